"""CSV export files of the second switch feed, stored one physical line per row.

Each file's first line is its header; columns bind by header name, so files
with another column order or without ``isFlaggedFraud`` load the same way.
Parsing is a handful of column expressions: the header travels to every million
lines of its file with one join, so that a very long file is spread over many
tasks, the line is split on commas outside double quotes with a regular
expression, and each target column picks its field by the header position.

Rules:

- one trailing carriage return is dropped from every line, a leading
  byte-order mark from the header;
- blank lines and repeats of the header are skipped;
- enclosing double quotes are removed (a doubled quote inside stands for one);
- '', 'NA', 'null' and 'NaN' are missing values;
- a line is good when it has as many fields as the header and its integer
  and money fields parse (money must be finite) or are missing;
- lines of a file without a first line are bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.schemas import MONEY_COLUMNS, PAYMENT_FIELDS
from paysift.sources.requests import NUMBER_PATTERN

NULL_TOKENS = ("", "NA", "null", "NaN")
INTEGER_COLUMNS = ("step", "isFraud", "isFlaggedFraud")
TEXT_COLUMNS = ("type", "nameOrig", "nameDest")
# Split on commas that are followed by an even number of double quotes.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
BOM = "\ufeff"
# Lines of one file that may share a task with their header.
HEADER_REACH = 1_000_000

GOOD_COLUMNS = ("file_name", "line_no") + tuple(name for name, _ in PAYMENT_FIELDS)


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r\\z", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): repeated deliveries of a line are identical."""
    return lines.dropDuplicates(["file_name", "line_no"])


def _cleaned_header(line: Column) -> Column:
    return F.regexp_replace(_strip_cr(line), f"^{BOM}", "")


def headers(lines: DataFrame) -> DataFrame:
    """Per file: the names in its header, and whether it had a BOM or CR."""
    raw = F.col("line")
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.split(_cleaned_header(raw), ",").alias("header_columns"),
                    raw.startswith(BOM).alias("has_bom"), raw.endswith("\r").alias("crlf")))


def _with_header(lines: DataFrame) -> DataFrame:
    """Lines after the first with ``header`` and ``header_columns`` of their file (null if it has none)."""
    reach = F.floor(F.col("line_no") / HEADER_REACH)
    files = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_first"),
                                           F.max(reach).alias("_last"))
    copies = files.select("file_name", _cleaned_header(F.col("_first")).alias("header"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), "_last")).alias("_reach"))
    return (lines.where(F.col("line_no") > 1).withColumn("_reach", reach).join(copies, ["file_name", "_reach"])
            .drop("_reach").withColumn("header_columns", F.split("header", ",")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with its kind: skipped, good or bad, and parsed fields.

    Adds ``kind`` ('skipped', 'good', 'bad'), ``reason`` for bad lines, and one
    typed column per payment field.
    """
    body = _with_header(lines)
    text = _strip_cr(F.col("line"))
    fields = F.transform(F.split(text, SPLIT_OUTSIDE_QUOTES, -1), _unquote)
    body = body.withColumn("_text", text).withColumn("_fields", fields)

    def raw_field(name: str) -> Column:
        pos = F.array_position(F.col("header_columns"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        return F.when(~value.isin(*NULL_TOKENS), value)

    # Staged projections: each field is extracted once, then typed once, which
    # keeps the generated code small.
    body = body.select("*", *[raw_field(name).alias(f"_raw_{name}") for name, _ in PAYMENT_FIELDS])
    typed = {}
    for name, dtype in PAYMENT_FIELDS:
        value = F.col(f"_raw_{name}")
        if name in INTEGER_COLUMNS:
            typed[name] = F.when(value.rlike(INTEGER_PATTERN), value.try_cast(dtype.simpleString()))
        elif name in MONEY_COLUMNS:
            number = F.when(value.rlike(NUMBER_PATTERN), value.try_cast("double"))
            typed[name] = F.when(F.abs(number) != F.lit(float("inf")), number)
        else:
            typed[name] = value
    body = body.select("file_name", "line_no", "line", "_text", "_fields", "header", "header_columns",
                       *[F.col(f"_raw_{n}") for n, _ in PAYMENT_FIELDS],
                       *[typed[n].alias(n) for n, _ in PAYMENT_FIELDS])
    problems = [F.col(f"_raw_{n}").isNotNull() & F.col(n).isNull()
                for n, _ in PAYMENT_FIELDS if n not in TEXT_COLUMNS]
    bad_value = problems[0]
    for p in problems[1:]:
        bad_value = bad_value | p
    skipped = (F.trim(F.col("_text")) == "") | (F.col("_text") == F.col("header"))
    field_count_off = F.size("_fields") != F.size("header_columns")
    no_header = F.col("header").isNull()
    kind = (F.when(skipped, F.lit("skipped")).when(no_header | field_count_off | bad_value, F.lit("bad"))
            .otherwise(F.lit("good")))
    reason = (F.when(skipped, F.lit(None).cast("string"))
              .when(no_header, F.lit("no_header"))
              .when(field_count_off, F.lit("field_count"))
              .when(bad_value, F.lit("bad_value")))
    return body.select("file_name", "line_no", "line", kind.alias("kind"), reason.alias("reason"),
                       *[F.col(name) for name, _ in PAYMENT_FIELDS])


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed log rows of the good lines, keyed by (file_name, line_no)."""
    return classified.where(F.col("kind") == "good").select(*GOOD_COLUMNS)


def bad_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: raw text of every rejected line with its reason."""
    return classified.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")


def file_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: header layout and counts of lines by kind."""
    kinds = (classified.groupBy("file_name")
             .agg(F.count_if(F.col("kind") == "skipped").alias("skipped_lines"),
                  F.count_if(F.col("kind") == "good").alias("good_lines"),
                  F.count_if(F.col("kind") == "bad").alias("bad_lines")))
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("total_lines"))
    head = headers(lines).select("file_name", "header_columns", "has_bom", "crlf")
    return (head.join(totals, "file_name", "left").join(kinds, "file_name", "left")
            .select("file_name", "header_columns", "has_bom", "crlf", "total_lines",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("skipped_lines", "good_lines", "bad_lines")]))


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, quarantined lines) of the feed."""
    classified = classify_lines(distinct_lines(lines))
    return good_rows(classified), bad_lines(classified)
