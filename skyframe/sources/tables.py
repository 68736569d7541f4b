"""Parquet sources and sinks.

* ``read_table``  reads a file, folder or URI (``file://``, ``hdfs://``, ``webhdfs://``,
  ``s3a://`` ...) with optional Hadoop client options and column pruning.
* ``read_folder`` reads the ``*.parquet`` files directly inside one folder (not its
  subfolders), merging the schemas of files written with different id column names.
* ``write_table`` / ``copy_dataset`` write Parquet, refusing an output that overlaps
  the input so that an overwrite can never destroy its own source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.sources import fs

# Columns of the flight table, in schema order.
FLIGHT_COLUMNS = (
    "icao24",
    "flight_id",
    "first_seen",
    "last_seen",
    "dof",
    "adep_p",
    "ades_p",
    "registration",
    "model",
    "typecode",
)

# Names under which the flight id column appears in different exports.
ID_ALIASES = ("flight_id", "flt_id")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _apply_hadoop_options(spark: SparkSession, options: Mapping[str, str] | None) -> None:
    """Hadoop client options (``fs.*``, ``dfs.*``) go to the session's Hadoop configuration."""
    if not options:
        return
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in options.items():
        conf.set(key[len("spark.hadoop."):] if key.startswith("spark.hadoop.") else key, str(value))


def read_table(
    spark: SparkSession,
    uri: str,
    columns: Iterable[str] | None = None,
    options: Mapping[str, str] | None = None,
    hadoop_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read Parquet at ``uri``; the schema comes from the file footers.

    ``columns`` prunes the scan (it shows up as ``ReadSchema`` in the plan).
    ``options`` are Parquet reader options; ``hadoop_options`` configure the
    filesystem client, as a WebHDFS or object-store source needs.
    """
    _apply_hadoop_options(spark, hadoop_options)
    reader = spark.read
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    df = reader.parquet(uri)
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def read_nanosecond_flights(spark: SparkSession, uri: str) -> DataFrame:
    """Read a flight table whose times are nanosecond timestamps, as data-frame tools write them.

    Spark reads such columns only as whole numbers; this sets the session's option for
    that, which must stay on until the result has been used.  Times come back at the
    microsecond they fall in, ``dof`` as a date; columns in another type stay as they are.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    flights = read_table(spark, uri)
    stored = dict(flights.dtypes)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def whole(name: str, nanos: int) -> Column:
        """Whole units of ``nanos`` since 1970, rounded down also before it, in whole-number arithmetic."""
        return F.expr(f"({name} - pmod({name}, {nanos}L)) div {nanos}L")

    times = {c: F.timestamp_add("MICROSECOND", whole(c, 1000), epoch) for c in ("first_seen", "last_seen")}
    times["dof"] = F.date_from_unix_date(whole("dof", 86_400_000_000_000).cast("int"))
    return flights.withColumns({c: value for c, value in times.items() if stored.get(c) == "bigint"})


def normalize_id_column(df: DataFrame, target: str = "flight_id", aliases=ID_ALIASES) -> DataFrame:
    """Bring the id column to one name.

    With only ``flt_id`` this is a rename; when files with both names were read
    together (``mergeSchema``), each row takes whichever name it was written with.
    """
    present = [a for a in aliases if a in df.columns]
    if not present:
        raise ValueError(f"no id column among {list(aliases)} in {df.columns}")
    id_col = F.coalesce(*[F.col(a) for a in present]).alias(target) if len(present) > 1 else F.col(present[0]).alias(target)
    out = []
    placed = False
    for c in df.columns:
        if c in present:
            if not placed:
                out.append(id_col)
                placed = True
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def read_folder(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] | None = None,
    id_column: str | None = "flight_id",
) -> DataFrame:
    """Read every Parquet file directly in a folder as one table.

    A path ending in ``.parquet`` or holding a glob is read as given; any other
    path is taken as a folder and only its ``*.parquet`` files are read (text
    files and subfolders are ignored).  No matching file is an error.  Schemas
    are merged so that files naming the id ``flt_id`` and ``flight_id`` can be
    mixed; ``id_column`` renames whichever is present.  ``columns`` (named with
    ``id_column``) prunes the scan.
    """
    is_glob = any(ch in path for ch in "*?[")
    target = path if is_glob or path.rstrip("/").endswith(".parquet") else f"{path.rstrip('/')}/*.parquet"
    try:
        df = spark.read.option("mergeSchema", "true").parquet(target)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no Parquet file found at {target}") from exc
    if id_column is not None and any(a in df.columns for a in ID_ALIASES):
        df = normalize_id_column(df, id_column)
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def _input_roots(df: DataFrame) -> list[str]:
    """The paths that ``df`` was read from, as they were given to the reader; the files under them are not listed."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    roots: list[str] = []
    for k in range(leaves.size()):
        kind = leaves.apply(k).getClass().getSimpleName()
        if kind.startswith("DataSourceV2"):
            return [unquote(f) for f in df.inputFiles()]
        if kind == "LogicalRelation" and leaves.apply(k).relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots += leaves.apply(k).relation().location().rootPaths().mkString("\n").split("\n")
    return roots


def _overlaps(df: DataFrame, out_uri: str) -> bool:
    """Whether writing to ``out_uri`` would replace files that ``df`` reads.

    That is so if an input path lies at or under it, or if it is an existing folder
    inside an input path.
    """
    out = fs.qualified(df.sparkSession, out_uri)
    roots = [r.rstrip("/") for r in _input_roots(df)]
    if any(r == out or r.startswith(out + "/") for r in roots):
        return True
    return any(out.startswith(r + "/") for r in roots) and fs.exists(df.sparkSession, out_uri)


def write_table(
    df: DataFrame,
    uri: str,
    mode: str = "overwrite",
    partition_by: Iterable[str] | None = None,
    max_records_per_file: int | None = None,
    options: Mapping[str, object] | None = None,
) -> str:
    """Write ``df`` as Parquet to ``uri`` and return ``uri``.  ``options`` are Parquet writer options.

    ``mode='overwrite'`` replaces earlier output; an output folder that holds the
    input's own files is refused.  ``max_records_per_file`` bounds file size.
    """
    if mode == "overwrite" and _overlaps(df, uri):
        raise ValueError(f"refusing to overwrite {uri}: it holds the input of this write")
    writer = df.write.mode(mode).options(**{k: str(v) for k, v in (options or {}).items()})
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri


def copy_dataset(
    spark: SparkSession,
    source_uri: str,
    target_uri: str,
    max_rows_per_file: int = 25_000,
    hadoop_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy a Parquet table between filesystems unchanged, bounding rows per file.

    The target's earlier content is replaced.  The row counts of source and
    target are compared (both come from Parquet footers) and a mismatch raises.
    Returns the target read back.
    """
    source = read_table(spark, source_uri, hadoop_options=hadoop_options)
    write_table(source, target_uri, mode="overwrite", max_records_per_file=max_rows_per_file)
    target = spark.read.parquet(target_uri)
    n_source, n_target = source.count(), target.count()
    if n_source != n_target:
        raise RuntimeError(f"copy lost rows: source has {n_source}, target {n_target}")
    return target
