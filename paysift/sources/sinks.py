"""Stored tables that readers see only when they are whole.

A stored table, or a set of outputs that belong together, is a folder of
versions and a list of those that were finished.  Writing adds a version folder
and then one row to that list.  A write that fails or is cut off is therefore
never read, an earlier version stays usable, and nothing is overwritten or deleted.

- ``write_version`` replaces a table: readers take the newest version.
- ``add_rows`` extends a table: readers take the rows of all versions.  Rows added
  under a batch number count once, however often the batch is repeated.
- ``publish`` records any files that a function writes, such as a model with the
  tables it was trained on.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift import schemas
from paysift.session import COMPACT

FINISHED = "_finished"
FINISHED_SCHEMA = "version string, batch_id bigint"
# Batch number of the rows that a table starts with.
SEED = -1

# Keep text fields exactly as they are: Spark's CSV writer trims by default.
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}


def publish(spark: SparkSession, root: str, write: Callable[[str], object], batch_id: int | None = None) -> str:
    """Let ``write(path)`` fill a new version folder under ``root``, then make it visible; returns the folder."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/version={version}"
    write(path)
    spark.createDataFrame([(version, batch_id)], FINISHED_SCHEMA).write.mode("append").parquet(f"{root}/{FINISHED}")
    return path


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Publish ``df`` as the newest version of the table at ``table_dir``; returns its folder."""
    options = {**(COMPACT if fmt == "parquet" else {}), **options}
    return publish(df.sparkSession, table_dir, df.write.format(fmt).options(**options).save)


def latest_version(spark: SparkSession, table_dir: str) -> str:
    """Folder of the newest finished version under ``table_dir``."""
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{table_dir}/{FINISHED}")
    newest = finished.agg(F.max("version")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no finished version under {table_dir}")
    return f"{table_dir}/version={newest}"


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None,
                **options) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_version(spark, table_dir))


def add_rows(df: DataFrame, table_dir: str, batch_id: int | None = None) -> None:
    """Add the rows of ``df`` to the table at ``table_dir``, once per ``batch_id`` if one is given."""
    publish(df.sparkSession, table_dir, df.write.parquet, batch_id)


def read_added(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows added to the table at ``table_dir``, with the ``batch_id`` they came under.

    The list of versions has one row per write.  It is joined without a hint, so
    Spark broadcasts it only while it is small.
    """
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{table_dir}/{FINISHED}")
    # Attempts of one batch hold the same rows; the first one finished serves.
    one_each = finished.groupBy(F.coalesce(F.col("batch_id").cast("string"), "version").alias("_write")).agg(
        F.min("version").alias("version"), F.min("batch_id").alias("batch_id"))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
    return reader.parquet(table_dir).join(one_each.drop("_write"), "version").drop("version")


def write_features_csv(abt: DataFrame, path: str) -> None:
    """Publish the feature table as headered CSV without an index column."""
    write_version(abt.select(*schemas.ABT_COLUMNS), path, "csv", **CSV_WRITE)


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported feature table back with its declared schema (bound by header)."""
    raw = read_latest(spark, path, "csv", schema=schemas.ABT, header="true", enforceSchema="false")
    return raw.select(*schemas.ABT_COLUMNS)


def write_json_records(df: DataFrame, path: str) -> None:
    """Publish one JSON object per row, null fields kept as null."""
    write_version(df, path, "json", ignoreNullFields="false")
