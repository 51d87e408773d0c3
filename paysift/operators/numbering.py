"""Dense 0-based numbering in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order key and sorted within each
partition; each row takes its position inside its partition, and a small table
of per-partition row counts (one row per partition, so its size is bounded by
the partition count) turns those positions into global ones.  This is the
DataFrame form of ``zipWithIndex``.

The range-partitioned rows are stored as Parquet in the shared working folder
before the counts are taken, so a lost executor cannot change which partition
a row lands in between the two passes, and later steps read only their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import COMPACT, new_run_dir

_PART = "_np_part"
_POS = "_np_pos"


def dense_index(df: DataFrame, order: Sequence[str | Column], id_col: str,
                partitions: int | None = None, one_each: bool = False) -> DataFrame:
    """Add ``id_col``: the row's 0-based position in ``order`` (ascending, nulls first).

    ``order`` must identify rows uniquely, otherwise ties get an arbitrary
    but consistent numbering within one run.  With ``one_each``, which takes column
    names only, one row of each tie is kept.  Ties share a range, so finding them
    moves and sorts no row a second time.
    """
    path = new_run_dir(df.sparkSession, "numbered")
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges stay contiguous and in order.
    by_range = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    if one_each:
        by_range = by_range.dropDuplicates(list(order))
    placed = (by_range
              .sortWithinPartitions(*cols)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    placed.write.parquet(path, **COMPACT)
    ranged = df.sparkSession.read.schema(placed.schema).parquet(path)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_np_rows"))
    # One row per partition: a tiny table, so an unpartitioned window is fine here.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_np_rows").over(before), F.lit(0)).alias("_np_offset"))
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(id_col, (F.col("_np_offset") + F.col(_POS)).cast("bigint"))
            .drop(_PART, _POS, "_np_offset"))
