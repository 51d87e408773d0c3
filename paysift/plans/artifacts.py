"""Derived tables shared by the jobs of one session, stored once per state of the log.

The warehouse, the feature table, the split and the trained model are built
by the first job that needs them and written under the session's workspace;
later jobs of the same session read them back, as downstream jobs read what
the load job wrote.  When files of the transaction log were added, replaced or
removed since, they are built anew.  Every build has a folder of its own, so a
failed one can be repeated.  Jobs whose purpose is to rebuild (the warehouse
build itself, the full refresh) always build.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paysift.session import new_run_dir, workspace_root
from paysift.sources.tables import table_path

_BUILT: dict[tuple[str, str, str, tuple], str] = {}


def log_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number, size and digest of the transaction log's files; only names, sizes and times are read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(table_path(data_dir, "txn_log")))
    return tuple(files.agg(F.count("path"), F.sum("length"),
                           F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def stored(spark: SparkSession, data_dir: str, name: str, build: Callable[[str], None]) -> str:
    """Path of artifact ``name`` for the log in ``data_dir``; ``build(path)`` writes it when needed."""
    key = (workspace_root(spark), data_dir.rstrip("/"), name, log_state(spark, data_dir))
    if key not in _BUILT:
        path = new_run_dir(spark, name)
        build(path)
        _BUILT[key] = path
    return _BUILT[key]
