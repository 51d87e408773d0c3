"""A folder of made-up CSV export files, from the files to warehouse and statistics."""

from __future__ import annotations

import os

import pytest

from paysift.plans import intake
from paysift.session import new_run_dir
from paysift.sources import csv_export, csv_feed

NAMES = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud"
OTHER = "isFraud,nameDest,amount,type,step,newbalanceDest,oldbalanceDest,newbalanceOrig,oldbalanceOrg,nameOrig,shop"
FILES = {
    "a/one.csv": ["\ufeff" + NAMES + ",isFlaggedFraud", "1,PAYMENT,10.50,C1,100,89.5,M1,0,0,0,0", "",
                  '25,TRANSFER,"1,234.50",C1,0,0,C2,0,0,0,0', "25,CASH_OUT,20,C2,20,0,C3,0,20,1,0"],
    # Another column order, one column more, no legacy flag, and lines that end in a carriage return.
    "b/two.csv": [x + "\r" for x in (OTHER, "0,M1,5,PAYMENT,2,0,0,95,100,C1,x", "0,M1,NA,,2,0,0,NaN,100,null,x", OTHER,
                                     "0,M1,5,PAYMENT,2,0,0,95,100,C1", "0\r,M1,5,PAYMENT,2,0,0,95,100,C1,x")],
}


def write_files(folder: str, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = f"{folder.removeprefix('file:')}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return folder


def test_folder_feeds_warehouse_and_statistics(spark):
    run = new_run_dir(spark, "export")
    document = intake.csv_export_refresh(spark, write_files(f"{run}/in", FILES), f"{run}/out").first()
    assert tuple(document.kpis) == (4, 35.5, 1, 25.0)
    assert document.charts.type_chart.labels == ["PAYMENT", "CASH_OUT"]
    stored = intake.open_export(spark, f"{run}/out")
    facts = stored["fact_transaction"].orderBy("Transaction_ID").collect()
    assert [(r.type, r.amount, r.oldbalanceOrg, r.isFraud) for r in facts] == [
        ("PAYMENT", 10.5, 100.0, 0), ("CASH_OUT", 20.0, 20.0, 1), ("PAYMENT", 5.0, 100.0, 0), (None, None, 100.0, 0)]
    accounts = {r.Account_Key: r.Account_ID for r in stored["dim_account"].collect()}
    assert [accounts[r.Sender_Account_Key] for r in facts] == ["C1", "C2", "C1", None]
    bad = {(r.file_name[-7:], r.line_no): r.reason for r in stored["quarantine"].collect()}
    assert bad == {("one.csv", 4): "bad_value", ("two.csv", 5): "field_count", ("two.csv", 6): "bad_value"}


def test_failed_refresh_leaves_the_last_one(spark):
    run = new_run_dir(spark, "export")
    intake.csv_export_refresh(spark, write_files(f"{run}/in", FILES), f"{run}/out")
    with pytest.raises(Exception):
        intake.csv_export_refresh(spark, f"{run}/nowhere", f"{run}/out")
    assert intake.open_export(spark, f"{run}/out")["fact_transaction"].count() == 4


def test_lines_are_numbered_across_pieces(spark):
    run = new_run_dir(spark, "pieces")
    write_files(f"{run}/in", {"x.csv": [str(i + 1) for i in range(9000)], "y.csv": [str(i + 1) for i in range(3)]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = csv_export.read_lines(spark, f"{run}/in")
        assert lines.count() == 9003 and lines.where("line_no <> cast(line as bigint)").isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_block_of_a_long_file_finds_its_header(spark, monkeypatch):
    monkeypatch.setattr(csv_feed, "HEADER_REACH", 3)
    rows = [("f", 1, "step,amount")] + [("f", i, f"{i},{i}.5") for i in range(2, 20)] + [("headless", 2, "1,2")]
    good, bad = csv_feed.ingest(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert {(r.line_no, r.step, r.amount) for r in good.collect()} == {(i, i, i + 0.5) for i in range(2, 20)}
    assert [(r.file_name, r.reason) for r in bad.collect()] == [("headless", "no_header")]
