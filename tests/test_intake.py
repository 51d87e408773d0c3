"""CSV feed and request parsing against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift import schemas
from paysift.sources import csv_feed
from paysift.sources import requests as rq
from paysift.sources.tables import read_log_lines, read_score_requests

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
NULLS = {"", "NA", "null", "NaN"}


def split_outside_quotes(text: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def python_csv(lines: pd.DataFrame):
    """(good keys, {bad key: reason}) of the feed by the documented rules."""
    lines = lines.drop_duplicates(["file_name", "line_no"])
    headers = {}
    for r in lines[lines.line_no == 1].itertuples():
        h = r.line[:-1] if r.line.endswith("\r") else r.line
        headers[r.file_name] = h.lstrip("\ufeff") if h.startswith("\ufeff") else h
    good, bad = set(), {}
    for r in lines[lines.line_no > 1].itertuples():
        header = headers.get(r.file_name)
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if header is None or text.strip() == "" or text == header:
            continue
        names = header.split(",")
        fields = split_outside_quotes(text)
        if len(fields) != len(names):
            bad[(r.file_name, r.line_no)] = "field_count"
            continue
        ok = True
        for name, value in zip(names, fields):
            if value in NULLS:
                continue
            if name in ("step", "isFraud", "isFlaggedFraud") and not INTEGER.match(value):
                ok = False
            if name in schemas.MONEY_COLUMNS and (not NUMBER.match(value) or math.isinf(float(value))):
                ok = False
        if ok:
            good.add((r.file_name, r.line_no))
        else:
            bad[(r.file_name, r.line_no)] = "bad_value"
    return good, bad


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_csv_feed_matches_python_rules(spark, data_root, folder):
    lines = read_log_lines(spark, f"{data_root}/{folder}")
    good_rows, bad = csv_feed.ingest(lines)
    want_good, want_bad = python_csv(lines.toPandas())
    assert {(r.file_name, r.line_no) for r in good_rows.collect()} == want_good
    assert {(r.file_name, r.line_no): r.reason for r in bad.collect()} == want_bad


def test_csv_binds_by_header_name(spark):
    # made-up feed: reordered header without isFlaggedFraud, a BOM, CRLF and quoted fields
    lines = [
        ("f.csv", 1, "\ufeffamount,step,type,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,"
                     "oldbalanceDest,newbalanceDest,isFraud\r"),
        ("f.csv", 2, '"12.50",3,"PAYMENT",C1 ,0,0,M1,0,0,0\r'),
        ("f.csv", 3, '"1,234.50",3,PAYMENT,C1,0,0,M1,0,0,0\r'),
        ("f.csv", 4, "\r"),
        ("f.csv", 5, "NA,null,,C2,NaN,0,M1,0,0,1"),
    ]
    df = spark.createDataFrame(lines, schemas.LOG_LINES)
    classified = {r.line_no: r for r in csv_feed.classify_lines(df).collect()}
    assert classified[2].kind == "good" and classified[2].amount == 12.5 and classified[2].step == 3
    assert classified[2].nameOrig == "C1 " and classified[2].isFlaggedFraud is None
    assert (classified[3].kind, classified[3].reason) == ("bad", "bad_value")
    assert classified[4].kind == "skipped"
    assert classified[5].kind == "good" and classified[5].amount is None and classified[5].type is None
    summary = csv_feed.file_summary(df, csv_feed.classify_lines(df)).first()
    assert summary.has_bom and summary.crlf and summary.total_lines == 5
    assert (summary.skipped_lines, summary.good_lines, summary.bad_lines) == (1, 2, 1)


def python_request(body):
    """(reason, sender, type, amount) by the documented validation rules."""
    if body is None:
        return "no_body", None, None, None
    try:
        def no_duplicates(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError("duplicate key")
            return dict(pairs)

        def no_constants(name):
            raise ValueError(name)
        doc = json.loads(body, object_pairs_hook=no_duplicates, parse_constant=no_constants)
    except ValueError:
        return "bad_json", None, None, None
    if not isinstance(doc, dict):
        return "bad_json", None, None, None
    if any(doc.get(k) is None for k in rq.FIELDS):
        return "missing_field", None, None, None

    def is_number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if not isinstance(doc["type"], str) or not (isinstance(doc["sender_id"], str)
                                                or is_number(doc["sender_id"])):
        return "bad_type", None, None, None
    amount = doc["amount"]
    if isinstance(amount, str):
        text = amount.strip(" ")
        value = float(text) if NUMBER.match(text) else None
    elif is_number(amount):
        value = float(amount)
    else:
        value = None
    if value is None or math.isinf(value) or math.isnan(value):
        return "bad_amount", None, None, None
    sender = doc["sender_id"] if isinstance(doc["sender_id"], str) else json.dumps(doc["sender_id"])
    return None, sender, doc["type"].upper(), value


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_request_validation_matches_python_rules(spark, data_root, folder):
    requests = read_score_requests(spark, f"{data_root}/{folder}")
    got = {r.request_id: (r.reason, r.sender_id, r.type, r.amount)
           for r in rq.with_validation(rq.distinct_requests(requests)).collect()}
    bodies = requests.select("request_id", "body").distinct().collect()
    want = {r.request_id: python_request(r.body) for r in bodies}
    assert got == want


def test_request_edge_cases(spark):
    # made-up request bodies covering each rejection reason and the accepted forms
    bodies = [
        (1, '{"sender_id": "C1", "receiver_id": "M1", "type": "transfer", "amount": " 250.00 "}'),
        (2, '{"amount": 1e3, "type": "WIRE", "receiver_id": "M1", "sender_id": 5006015237, "note": "x"}'),
        (3, None), (4, "[]"), (5, '{"sender_id": "C1"'),
        (6, '{"sender_id": "C1", "receiver_id": null, "type": "DEBIT", "amount": "5"}'),
        (7, '{"sender_id": true, "receiver_id": "M1", "type": "DEBIT", "amount": "5"}'),
        (8, '{"sender_id": "C1", "receiver_id": "M1", "type": "DEBIT", "amount": "12,50"}'),
        (9, '{"sender_id": "C1", "receiver_id": "M1", "type": "DEBIT", "amount": "1e999"}'),
        (10, '{"sender_id": "C1", "receiver_id": "M1", "type": "DEBIT", "amount": "-5.5"}'),
    ]
    df = spark.createDataFrame([(i, None, b) for i, b in bodies], schemas.SCORE_REQUESTS)
    out = {r.request_id: r for r in rq.parse_score_requests(df).collect()}
    assert (out[1].type, out[1].amount, out[1].error) == ("TRANSFER", 250.0, None)
    assert (out[2].sender_id, out[2].amount) == ("5006015237", 1000.0)
    assert [out[i].error for i in range(3, 10)] == [
        "no_body", "bad_json", "bad_json", "missing_field", "bad_type", "bad_amount", "bad_amount"]
    assert out[10].amount == -5.5
    assert out[6].sender_id is None and out[6].amount is None


def test_body_is_one_json_value(spark):
    # Made-up request bodies.
    good = '{"sender_id": %s, "receiver_id": "M1", "type": "transfer", "amount": 5}'
    bodies = [good % "12", good % "7" + " x", good % "7" + good % "7", good % "7" + ", 1", good % "7" + "]",
              " " + good % "007", good % '"C7"' + " \n"]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    got = rq.with_validation(df).orderBy("request_id").collect()
    assert [r.reason for r in got] == [None, *["bad_json"] * 5, None]
    assert (got[0].sender_id, got[6].sender_id) == ("12", "C7")


def test_request_dedup_marks_retries(spark):
    rows = [(1, "2026-12-01 00:00:02", "b"), (2, "2026-12-01 00:00:01", "b"),
            (3, "2026-12-01 00:00:03", None), (3, "2026-12-01 00:00:03", None)]
    df = (spark.createDataFrame(rows, "request_id bigint, t string, body string")
          .select("request_id", F.to_timestamp("t").alias("received_at"), "body"))
    out = {r.request_id: r for r in rq.request_dedup(df).collect()}
    assert (out[2].is_retry, out[2].first_request_id) == (False, 2)
    assert (out[1].is_retry, out[1].first_request_id) == (True, 2)
    assert (out[3].copies, out[3].is_retry, out[3].first_request_id) == (2, False, 3)


def test_numbers_keep_their_text_and_bodies_are_parsed_once(spark):
    # Made-up bodies: numeric IDs, repeated keys that are not read, text after the object.
    rest = '"receiver_id": 1.50, "type": "payment", "amount"'
    bodies = {'{"sender_id": 1e3, %s: 1e3}' % rest: ("1e3", "1.50", "PAYMENT", 1000.0, None),
              '{"note": 1, "note": "\\"sender_id\\": 5", "sender_id": "007", %s: " 5 "}' % rest: ("007", "1.50", "PAYMENT", 5.0, None),
              '{"sender_id": 12345678901234567890.10, %s: "-0.5"}' % rest: ("12345678901234567890.10", "1.50", "PAYMENT", -0.5, None),
              '{"sender_id": true, %s: 1}' % rest: (None,) * 4 + ("bad_type",),
              '{"sender_id": 1, %s: 1}, {}' % rest: (None,) * 4 + ("bad_json",),
              '{"sender_id": 01, %s: 1}' % rest: (None,) * 4 + ("bad_json",)}
    rows = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], schemas.SCORE_REQUESTS)
    parsed = rq.parse_score_requests(rows)
    assert [tuple(r)[2:] for r in parsed.orderBy("request_id").collect()] == list(bodies.values())
    plan = parsed.where("error is null").select("amount")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
