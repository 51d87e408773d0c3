"""Finding credentials in texts: known shapes, and strings too random to be words.

Three shapes are matched exactly: a secret's name with an assigned value, cloud
access keys, and long hexadecimal strings.  Beyond these, every long string of
key characters is scanned with a sliding window whose Shannon entropy is kept
up to date from character counts; a window above the limit for the string's
character class marks the string, unless the allow-list knows it as harmless.
Positions are code points, ends are exclusive.

Odd input: a null or empty text has no findings; repeated rows are scanned each
for itself; an empty table gives an empty result; other columns pass unchanged,
except those named like a result column, which are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]+"
# Matches are whole runs, so asking for 24 characters finds the runs that long and no others.
HEX = "[0-9a-f]{24,}"
MIN_VALUE, MIN_ACCESS = 6, 20

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
# Bits per character that a window must reach, by character class.
HEX_BITS, MIXED_BITS = 3.0, 3.8
# Without a digit, long compound words and joined names reach up to 3.92 bits, so random keys must exceed that.
LETTER_BITS = 3.95
DIGIT_BITS = 2.6
# Strings that look random but are no secrets: UUIDs, paths of words, and placeholders.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|^/?(?:[A-Za-z]+[/_-])++[A-Za-z]*$|(?i:example|placeholder)")


def _spans(text: Column, pattern: str, kind: int, keep, group: int = 0) -> Column:
    """Matches of ``pattern`` as (start, kind, end, value), those for which ``keep(value)`` holds."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("match"), value.alias("value"))
    span = "struct<start:int,kind:int,end:int,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                       piece["value"].alias("value"))
        good = piece["match"].isNotNull() & keep(piece["value"])
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], one))
                        .otherwise(state["spans"]).alias("spans"))

    # Most texts hold no match at all and need a single pass.
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])
                  ).otherwise(F.array().cast(f"array<{span}>"))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of ``value``."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    first = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"),
        F.lit(float("inf")).alias("least"), F.lit(0).alias("n"))
    before = F.concat(F.array_repeat(F.lit(0), window), codes)
    pairs = F.slice(F.arrays_zip(codes.alias("new"), before.alias("old")), F.lit(1), F.length(value))

    def step(state: Column, pair: Column) -> Column:
        new, old, counts = pair["new"], pair["old"], state["counts"]
        up, down = F.get(counts, new - 1), F.get(counts, old - 1)
        # Sum of count * log2(count) after the old character leaves and the new one enters.
        change = F.when(new == old, F.lit(0.0)).otherwise(
            _weight(up + 1) - _weight(up)
            + F.when(old > 0, _weight(down - 1) - _weight(down)).otherwise(F.lit(0.0)))
        total, n = state["sum"] + change, state["n"] + 1
        moved = F.transform(counts, lambda v, i: v + (i + 1 == new).cast("int") - (i + 1 == old).cast("int"))
        least = F.when((n >= window) & (total < state["least"]), total).otherwise(state["least"])
        return F.struct(moved.alias("counts"), total.alias("sum"), least.alias("least"), n.alias("n"))

    return F.aggregate(pairs, first, step,
                       lambda s: F.lit(math.log2(window)) - s["least"] / window)


def _random(value: Column) -> Column:
    is_hex = value.rlike("^[0-9a-fA-F]+$")
    digits = value.rlike("^[0-9]+$")
    limit = (F.when(digits, F.lit(DIGIT_BITS)).when(~value.rlike("[0-9]"), F.lit(LETTER_BITS))
             .when(is_hex, F.lit(HEX_BITS)).otherwise(F.lit(MIXED_BITS)))
    scored = (digits | value.rlike("[A-Za-z]")) & ~value.rlike(ALLOWED)
    return F.when(scored, highest_entropy(value) >= limit).otherwise(F.lit(False))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``secrets``: an array of (start, kind, end, value) by position."""
    text = F.coalesce("text", F.lit(""))
    found = F.concat(
        _spans(text, ASSIGN, 0, lambda v: F.length(v) >= MIN_VALUE, group=1),
        _spans(text, ACCESS, 1, lambda v: F.length(v) >= MIN_ACCESS),
        _spans(text, HEX, 2, lambda v: F.lit(True)),
        _spans(text, CANDIDATE, 3, _random))
    return docs.withColumn("secrets", F.array_sort(found))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document the number of findings of each known shape, their digest, and all spans."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))
