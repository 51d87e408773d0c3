"""Scoring requests: JSON bodies posted by the web form and by API clients.

Each body is parsed once, into Spark's ``VARIANT`` type, which keeps the JSON kind of
every field.  Validation is a set of column expressions on the result, so one
bad body never fails a batch.  A JSON reader turns the number ``1e3`` into 1000.0;
since numbers may be account IDs, they are put in quotes, behind a mark of their own,
before the body is parsed, and keep their text.  Keys that are not read may
occur more than once; of a repeated key that is read, the last one counts.

A record is valid when its body is a JSON object whose ``sender_id``,
``receiver_id``, ``type`` and ``amount`` are present and not null, ``type`` is
a string, ``sender_id`` a string or a number, and ``amount`` a string or a
number that is a finite number in plain or exponent notation once
surrounding spaces are trimmed.  Unknown types and negative amounts are valid:
the model decides about them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.skew import hot_keys, skew_safe_lookup

FIELDS = ("sender_id", "receiver_id", "type", "amount")

# Plain or exponent notation of a finite decimal number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A number outside of strings ($2), with everything between it and the one before ($1).
JSON_NUMBER = (r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,}\]]|\z)')
BODY_SCHEMA = f"array<struct<{', '.join(f'{name}: variant' for name in FIELDS)}>>"

# Reasons a request is rejected, in the order they are checked.
REJECTION_REASONS = ("no_body", "bad_json", "missing_field", "bad_type", "bad_amount")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redelivered copies are identical)."""
    return requests.dropDuplicates(["request_id"])


def _parsed(requests: DataFrame) -> DataFrame:
    """Add ``_doc``, an array with the fields of the body if that is one JSON object, and ``_mark``.

    The body is read as the first of two elements of an array; the second, which holds
    the mark, is found in its place only if the body is one complete value.  Columns made by ``explode`` are not computed again where a
    later filter uses them.
    """
    mark = F.md5(F.col("body").cast("binary"))
    marked = F.regexp_replace("body", F.lit(JSON_NUMBER), F.concat(F.lit('$1"'), mark, F.lit('$2"')))
    pair = F.concat(F.lit("["), marked, F.lit(f',{{"{FIELDS[0]}":"'), mark, F.lit('"}]'))
    doc = F.from_json(pair, BODY_SCHEMA,
                      {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    return requests.select("*", F.explode(F.array(F.struct(doc.alias("doc"), mark.alias("mark")))).alias("_p")).select(
        *requests.columns, F.col("_p.doc").alias("_doc"), F.col("_p.mark").alias("_mark"))


def with_validation(requests: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` (null for valid records).

    The reason is the first that applies: no_body, bad_json, missing_field,
    bad_type, bad_amount.
    """
    fields, last = (F.try_element_at("_doc", F.lit(i)) for i in (1, 2))
    is_whole = (F.size("_doc") == 2) & (F.try_variant_get(last[FIELDS[0]], "$", "string") == F.col("_mark"))
    raw = _parsed(requests).select(
        *requests.columns, "_mark", (is_whole & fields.isNotNull()).alias("_is_object"),
        *[fields[name].alias(f"_{name}") for name in FIELDS])
    # A field that is neither a string nor a number keeps its JSON text, for receivers only.
    numbers = F.concat(F.lit('"'), F.col("_mark"), F.lit('([^"]*)"'))
    texts, is_string, is_number = {}, {}, {}
    for name in FIELDS:
        value = F.col(f"_{name}")
        text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        is_number[name] = F.coalesce(text.startswith(F.col("_mark")), F.lit(False))
        is_string[name] = text.isNotNull() & ~is_number[name]
        texts[name] = (F.when(is_number[name], F.substring(text, 33, F.length(text))).when(is_string[name], text)
                       .otherwise(F.regexp_replace(F.to_json(value), numbers, F.lit("$1"))))
    missing = F.lit(False)
    for name in FIELDS:
        missing = missing | F.col(f"_{name}").isNull() | F.is_variant_null(f"_{name}")
    trimmed = F.trim(texts["amount"])
    number = F.when((is_string["amount"] | is_number["amount"]) & trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
    amount = F.when(F.abs(number) < float("inf"), number)
    reason = (F.when(F.col("body").isNull(), F.lit("no_body"))
              .when(~F.coalesce("_is_object", F.lit(False)), F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(~is_string["type"] | ~(is_string["sender_id"] | is_number["sender_id"]), F.lit("bad_type"))
              .when(amount.isNull(), F.lit("bad_amount")))
    values = [texts["sender_id"], texts["receiver_id"], F.upper(texts["type"]), amount]
    checked = raw.select(*requests.columns, reason.alias("reason"), *[v.alias(n) for v, n in zip(values, FIELDS)])
    return checked.select(*requests.columns, *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in FIELDS], "reason")


def parse_score_requests(requests: DataFrame) -> DataFrame:
    """One row per record with typed fields, or null fields and an error."""
    return parsed_fields(distinct_requests(requests))


def parsed_fields(records: DataFrame) -> DataFrame:
    """As ``parse_score_requests``, for requests without redelivered copies."""
    return with_validation(records).select("request_id", "received_at", *FIELDS, F.col("reason").alias("error"))


def request_rejections(requests: DataFrame) -> DataFrame:
    """The records that fail validation, with their body and reason class."""
    checked = with_validation(distinct_requests(requests))
    return checked.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body",
                                                              "reason")


def request_dedup(requests: DataFrame) -> DataFrame:
    """Copies per request_id, and whether a record retries an earlier identical body.

    The earliest record per body (by received_at, then request_id) is found
    with partial aggregation; the per-body result is joined back with the
    hot-key split, so a body repeated by many clients does not land in one task.
    """
    records = (requests.groupBy("request_id")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("received_at").alias("received_at"),
                    F.first("body").alias("body")))
    firsts = (records.where(F.col("body").isNotNull()).groupBy("body")
              .agg(F.min_by("request_id", F.struct("received_at", "request_id")).alias("_first_id"),
                   F.count(F.lit(1)).alias("_n")))
    total = records.count()
    hot = hot_keys(firsts.select("body", "_n"), "body", total_rows=total, count_col="_n")
    joined = skew_safe_lookup(records, "body", firsts, "body", [("_first_id", "_first_id")], hot,
                              salt_source="request_id")
    first_id = F.coalesce(F.when(F.col("body").isNotNull(), F.col("_first_id")), F.col("request_id"))
    return joined.select("request_id", "received_at", "copies",
                         (first_id != F.col("request_id")).alias("is_retry"),
                         first_id.alias("first_request_id"))


REQUEST_DEDUP_SQL = """
WITH r AS (SELECT request_id, count(*) AS copies, any_value(received_at) AS received_at,
                  any_value(body) AS body FROM score_requests GROUP BY request_id),
f AS (SELECT body, arg_min(request_id, (received_at, request_id)) AS first_id
      FROM r WHERE body IS NOT NULL GROUP BY body)
SELECT r.request_id, r.received_at, r.copies,
       coalesce(f.first_id, r.request_id) <> r.request_id AS is_retry,
       coalesce(f.first_id, r.request_id) AS first_request_id
FROM r LEFT JOIN f ON r.body = f.body
"""


# Reference SQL (DuckDB): the validation rules over a view ``score_requests``.
REQUESTS_VALIDATED_CTE = r"""
rq AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM score_requests),
rq_json AS (SELECT *, body IS NOT NULL AND json_valid(body) AS ok_json FROM rq),
rq_obj AS (SELECT *, ok_json AND json_type(CASE WHEN ok_json THEN body END) = 'OBJECT' AS is_obj FROM rq_json),
rq_kinds AS (SELECT *,
             json_type(CASE WHEN is_obj THEN body END, '$.sender_id') AS k_sender,
             json_type(CASE WHEN is_obj THEN body END, '$.receiver_id') AS k_receiver,
             json_type(CASE WHEN is_obj THEN body END, '$.type') AS k_type,
             json_type(CASE WHEN is_obj THEN body END, '$.amount') AS k_amount
      FROM rq_obj),
rq_amount AS (SELECT *,
             CASE WHEN k_amount = 'VARCHAR' THEN
                    CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.amount'), ' '),
                                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trim(json_extract_string(body, '$.amount'), ' ') AS DOUBLE) END
                  WHEN k_amount IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN TRY_CAST(json_extract(body, '$.amount') AS DOUBLE) END AS amount_raw
      FROM rq_kinds),
rq_valid AS (SELECT *,
             CASE WHEN body IS NULL THEN 'no_body'
                  WHEN NOT is_obj THEN 'bad_json'
                  WHEN k_sender IS NULL OR k_sender = 'NULL' OR k_receiver IS NULL OR k_receiver = 'NULL'
                       OR k_type IS NULL OR k_type = 'NULL' OR k_amount IS NULL OR k_amount = 'NULL'
                    THEN 'missing_field'
                  WHEN k_type <> 'VARCHAR' OR k_sender NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN 'bad_type'
                  WHEN amount_raw IS NULL OR NOT isfinite(amount_raw) THEN 'bad_amount' END AS reason
      FROM rq_amount),
parsed AS (SELECT request_id, received_at,
                  CASE WHEN reason IS NULL THEN
                       CASE WHEN k_sender = 'VARCHAR' THEN json_extract_string(body, '$.sender_id')
                            ELSE CAST(json_extract(body, '$.sender_id') AS VARCHAR) END END AS sender_id,
                  CASE WHEN reason IS NULL THEN
                       CASE WHEN k_receiver = 'VARCHAR' THEN json_extract_string(body, '$.receiver_id')
                            ELSE CAST(json_extract(body, '$.receiver_id') AS VARCHAR) END END AS receiver_id,
                  CASE WHEN reason IS NULL THEN upper(json_extract_string(body, '$.type')) END AS type,
                  CASE WHEN reason IS NULL THEN amount_raw END AS amount,
                  reason AS error, body
           FROM rq_valid)
"""

PARSE_SCORE_REQUESTS_SQL = f"""
WITH {REQUESTS_VALIDATED_CTE}
SELECT request_id, received_at, sender_id, receiver_id, type, amount, error FROM parsed
"""

REQUEST_REJECTIONS_SQL = f"""
WITH {REQUESTS_VALIDATED_CTE}
SELECT request_id, received_at, body, error AS reason FROM parsed WHERE error IS NOT NULL
"""

STREAM_REQUEST_RATES_SQL = f"""
WITH {REQUESTS_VALIDATED_CTE}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start,
       count(*) AS requests, count(*) FILTER (WHERE error IS NULL) AS valid_requests,
       count(*) FILTER (WHERE error IS NOT NULL) AS rejected_requests
FROM parsed GROUP BY 1
"""
