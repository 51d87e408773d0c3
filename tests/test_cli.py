"""The command-line runner publishes a job's result as a table version."""

from __future__ import annotations

from paysift.__main__ import main
from paysift.session import new_run_dir
from paysift.sources.sinks import read_latest


def test_cli_publishes_result(spark, data_root):
    out = new_run_dir(spark, "cli")
    main(["type_distribution", f"{data_root}/sf0.001", "--out", out])
    main(["type_distribution", f"{data_root}/sf0.001", "--out", out])
    table = read_latest(spark, out)
    assert table.columns == ["type", "count", "rank"] and table.count() > 0
