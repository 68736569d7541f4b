"""Sources and sinks: folder scans, id-column drift, overwrite safety, bounded files, partitions."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyframe.plans import stores
from skyframe.sources.tables import copy_dataset, read_folder, read_table, table_path, write_table


@pytest.fixture()
def flights(spark, sf0001):
    return read_table(spark, table_path(sf0001, "flight_list"))


def test_folder_scan_ignores_text_files_and_subfolders(spark, flights, tmp_path):
    folder = str(tmp_path / "processed")
    flights.repartition(3).write.parquet(folder)
    (tmp_path / "processed" / "notes.txt").write_text("not data")
    flights.limit(7).write.parquet(str(tmp_path / "processed" / "old"))
    got = read_folder(spark, folder, id_column=None)
    assert got.count() == flights.count()


def test_folder_without_parquet_is_an_error(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "empty"))


def test_mixed_id_column_names_are_merged(spark, flights, tmp_path):
    folder = str(tmp_path / "drifted")
    parts = [flights.where(F.minute("first_seen") % 3 == i) for i in range(3)]
    parts[0].withColumnRenamed("flight_id", "flt_id").write.parquet(folder, mode="append")
    parts[1].write.parquet(folder, mode="append")
    parts[2].write.parquet(folder, mode="append")
    got = read_folder(spark, folder)
    assert got.where(F.col("flight_id").isNull()).count() == flights.where(F.col("flight_id").isNull()).count()
    assert got.count() == flights.count()


def test_overwrite_of_own_input_is_refused(spark, flights, tmp_path):
    out = str(tmp_path / "t")
    flights.write.parquet(out)
    again = spark.read.parquet(out)
    with pytest.raises(ValueError):
        write_table(again, out)


def test_copy_bounds_rows_per_file_and_replaces_target(spark, sf0001, tmp_path):
    target = str(tmp_path / "copy")
    (tmp_path / "copy").mkdir()
    (tmp_path / "copy" / "stale.parquet").write_bytes(b"old")
    got = copy_dataset(spark, table_path(sf0001, "flight_list"), target, max_rows_per_file=1000)
    files = glob.glob(os.path.join(target, "*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 1000 for f in files)
    source = read_table(spark, table_path(sf0001, "flight_list"))
    assert got.exceptAll(source).count() == 0 and source.exceptAll(got).count() == 0


def test_partitioned_store_reads_one_month(spark, flights, tmp_path):
    out = str(tmp_path / "by_month")
    stored = stores.partitioned_store(spark, flights, out)
    assert stored.count() == flights.count()
    june = stores.read_partition(spark, out, 2023, 6)
    expected = flights.where((F.year("dof") == 2023) & (F.month("dof") == 6)).count()
    assert june.count() == expected
    assert "PartitionFilters" in june._jdf.queryExecution().executedPlan().toString()
    assert stores.read_partition(spark, out, None, None).count() == flights.where(F.col("dof").isNull()).count()


def test_fill_and_save_reads_back_the_written_rows(spark, flights, tmp_path):
    out = str(tmp_path / "filled")
    got = stores.fill_and_save(spark, flights, out)
    assert got.count() == flights.count()
    assert got.where(F.col("adep_p").isNull()).count() == 0
    # Running again replaces the earlier output instead of adding to it.
    again = stores.fill_and_save(spark, flights, out)
    assert again.count() == flights.count()
