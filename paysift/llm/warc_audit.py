"""Web archives: records at their offsets, and a fixity audit of two replicas.

Every record is hashed.  Records are grouped by ranges of their offset in the
archive file, ranges by larger ranges, and so on up to one root per archive;
each range's hash covers the ordered offsets and hashes below it.  Two replicas
are compared from the roots down, and only the ranges that differ are opened,
so an audit of healthy replicas reads one row per archive.

Odd input: null fields of a page are written as empty; repeated pages are
records of their own; pages without an id go to an archive of their own, -1;
an empty table gives no records; of several records at one offset, all are
covered by the hash of that offset; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.llm.frames import stored

PAGES_PER_ARCHIVE = 1000
# Records within 64 KiB form the lowest range; 16 ranges form the next larger one.
RANGE_BITS, STEP_BITS = 16, 4


def warc_records(pages: DataFrame, per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """Pages (page_id, url, html) as WARC records: archive, offset, length, page_id, record."""
    html = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"),
        F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), "url", html).cast("binary"), 256),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"))
    rows = pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)).cast("bigint").alias("archive"),
        "page_id", F.concat(head, html, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    rows = rows.withColumn("length", F.octet_length("record").cast("bigint"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
                       "length", "page_id", "record")


def hash_tree(records: DataFrame, levels: int) -> DataFrame:
    """Hashes (level, archive, place, hash): level 0 has offsets, each higher one ranges of the last."""
    digest = F.sha2("record", 256)
    level = records.groupBy("archive", F.col("offset").alias("place")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(digest)), ",").cast("binary"), 256).alias("hash"))
    level = stored(level, "record_hashes")
    tree = level.select(F.lit(0).alias("level"), "archive", "place", "hash")
    for i in range(1, levels + 1):
        below = F.array_sort(F.collect_list(F.struct("place", "hash")))
        listed = F.array_join(F.transform(below, lambda x: F.concat_ws(":", x["place"], x["hash"])), ",")
        bits = RANGE_BITS if i == 1 else STEP_BITS
        level = stored(level.groupBy("archive", F.shiftright("place", bits).alias("up")).agg(
            F.sha2(listed.cast("binary"), 256).alias("hash")).withColumnRenamed("up", "place"), "range_hashes")
        tree = tree.unionByName(level.select(F.lit(i).alias("level"), "archive", "place", "hash"))
    return tree


def tree_levels(*replicas: DataFrame) -> int:
    """Levels after which each archive is a single range."""
    last = max(r.agg(F.max("offset")).first()[0] or 0 for r in replicas)
    return 1 + max(0, -(-(last.bit_length() - RANGE_BITS) // STEP_BITS))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Offsets at which two replicas differ: archive, offset and status (changed, missing or extra)."""
    levels = tree_levels(primary, replica)
    ours, theirs = hash_tree(primary, levels), hash_tree(replica, levels)
    open_ranges = None
    for i in range(levels, -1, -1):
        left = ours.where(F.col("level") == i).select("archive", "place", F.col("hash").alias("ours"))
        right = theirs.where(F.col("level") == i).select("archive", "place", F.col("hash").alias("theirs"))
        if open_ranges is not None:
            bits = RANGE_BITS if i == 0 else STEP_BITS
            parent = open_ranges.select("archive", F.col("place").alias("up"))
            left, right = (x.withColumn("up", F.shiftright("place", bits)).join(parent, ["archive", "up"], "left_semi")
                           .drop("up") for x in (left, right))
        differing = left.join(right, ["archive", "place"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        open_ranges = stored(differing, "differing_ranges")
    status = (F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed"))
    return open_ranges.select("archive", F.col("place").alias("offset"), status.alias("status"))
