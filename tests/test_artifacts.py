"""Derived tables follow the log they were built from."""

import pytest

from paysift.plans.artifacts import stored


def test_changed_log_is_built_anew(spark, tmp_path):
    log, built = f"{tmp_path}/txn_log.parquet", []
    spark.range(3).write.parquet(log)
    first = stored(spark, str(tmp_path), "copy", built.append)
    assert stored(spark, str(tmp_path), "copy", built.append) == first
    spark.range(8).write.mode("append").parquet(log)
    assert stored(spark, str(tmp_path), "copy", built.append) != first
    assert len(built) == 2


def test_failed_build_can_be_repeated(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/txn_log.parquet")

    def half(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise OSError("storage went away")

    with pytest.raises(OSError):
        stored(spark, str(tmp_path), "copy", half)
    path = stored(spark, str(tmp_path), "copy", lambda path: spark.range(5).write.parquet(path))
    assert spark.read.parquet(path).count() == 5
