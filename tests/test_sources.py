"""Readers and writers: CSV log by header name, SQL over the stored warehouse, round trips."""

from __future__ import annotations

import os

from paysift import schemas
from paysift.operators.records import distinct_records
from paysift.session import new_run_dir
from paysift.sources.csv_export import read_log
from paysift.sources.sinks import read_latest, write_version


def write_csv(path: str, header: list[str], rows: list[tuple]) -> None:
    path = path.removeprefix("file:")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_csv_log_many_splits(spark):
    run = new_run_dir(spark, "csv_split")
    names = [n for n, _ in schemas.PAYMENT_FIELDS]
    rows = [(i % 700, "PAYMENT", float(i), f"C{i}", 0.0, 0.0, "M1", 0.0, 0.0, 0, 0) for i in range(20000)]
    write_csv(f"{run}/in/part-0.csv", names, rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(f"{run}/in").rdd.getNumPartitions() > 1
        log = read_log(spark, f"{run}/in")
        assert all(r.row_id == int(r.amount) for r in log.select("row_id", "amount").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_publishing_keeps_earlier_versions(spark):
    path = new_run_dir(spark, "versions")
    first = write_version(spark.range(3), path)
    second = write_version(spark.range(5), path)
    assert first != second
    assert read_latest(spark, path).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_stored_tables_are_compressed_well(spark, tmp_path):
    write_version(spark.range(3), str(tmp_path / "table"))
    assert all(f.endswith(".zstd.parquet") for f in read_latest(spark, str(tmp_path / "table")).inputFiles())
