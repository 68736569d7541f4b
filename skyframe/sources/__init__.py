"""Readers and writers for flight tables on any filesystem Spark supports."""

from skyframe.sources.tables import (
    FLIGHT_COLUMNS,
    ID_ALIASES,
    copy_dataset,
    normalize_id_column,
    read_folder,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "FLIGHT_COLUMNS",
    "ID_ALIASES",
    "copy_dataset",
    "normalize_id_column",
    "read_folder",
    "read_table",
    "table_path",
    "write_table",
]
