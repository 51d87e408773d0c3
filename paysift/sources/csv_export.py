"""A folder of headered CSV export files, read with each line's file and number.

Spark's CSV reader takes one header for all files, so it puts values under the
wrong names when files differ in column order.  Here the files are read as plain
lines, and ``paysift.sources.csv_feed`` parses each by the header of its own file.

Large files are read in many pieces.  The lines are stored once as they are read,
with their place in their piece; the number of lines before each piece then gives
the line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.operators.numbering import dense_index
from paysift.schemas import PAYMENT_FIELDS
from paysift.session import new_run_dir
from paysift.sources import csv_feed


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: file_name, line_no from 1, and line."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    path = new_run_dir(spark, "export_lines")
    text.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("piece"),
                F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).write.parquet(path)
    lines = spark.read.parquet(path)
    # One row per piece of a file, which is at least a hundred megabytes unless the file ends before.
    pieces = lines.groupBy("file_name", "piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("file_name", "piece", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return lines.join(pieces, ["file_name", "piece"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the good lines under ``folder`` with ``row_id``, their position in file and line order."""
    good, _ = csv_feed.ingest(read_lines(spark, folder))
    return dense_index(good, ["file_name", "line_no"], "row_id").select("row_id", *[name for name, _ in PAYMENT_FIELDS])
