"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.

Money is summed exactly: amounts carry two decimals, so they are summed as
``DECIMAL(18,2)`` and only the total is turned back into a double.  A double
sum would depend on the order of addition and therefore on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schemas import STANDARD_TYPES

MONEY_DECIMAL = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def money_sum_exact(c: str | Column) -> Column:
    """Exact decimal sum of the non-null, non-NaN values (null if there are none)."""
    return F.sum(nan_to_null(c).cast(MONEY_DECIMAL))


def money_sum(c: str | Column) -> Column:
    """Sum of non-null, non-NaN money values as a double, 0 if there are none."""
    return F.coalesce(money_sum_exact(c).cast("double"), F.lit(0.0))


def money_mean(c: str | Column) -> Column:
    """Mean of non-null, non-NaN money values, null if there are none."""
    clean = nan_to_null(c)
    return money_sum_exact(c).cast("double") / F.nullif(F.count(clean), F.lit(0))


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double, null when whole is 0."""
    return (F.lit(100.0) * col(part)) / F.nullif(col(whole), F.lit(0))


def hour_of_day(step: str | Column = "step") -> Column:
    """Hour of the day of an hourly step: step mod 24, always in 0..23."""
    return F.pmod(col(step), F.lit(24)).cast("bigint")


def sim_day(step: str | Column = "step") -> Column:
    """Simulated day of an hourly step: steps 1..24 are day 1."""
    return (F.floor((col(step) - 1) / 24) + 1).cast("bigint")


def amount_band(amount: str | Column = "amount") -> Column:
    """Order of magnitude of an amount: b with 10^b <= amount < 10^(b+1), -1 below 1.

    ``log10`` can land just below an exact power of ten, so the estimate is
    corrected against the power it names.
    """
    a = col(amount)
    guess = F.floor(F.log10(a))
    corrected = (F.when(F.pow(F.lit(10.0), guess + 1) <= a, guess + 1)
                 .when(F.pow(F.lit(10.0), guess) > a, guess - 1)
                 .otherwise(guess))
    return F.when(a >= 1, corrected).otherwise(F.lit(-1)).cast("int")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, 0 when the denominator is 0 (null stays null)."""
    n, d = col(numerator), col(denominator)
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def amount_vs_avg(amount: str | Column, avg: str | Column) -> Column:
    """Amount relative to the sender's mean plus one; 0 when that divisor is 0."""
    return safe_ratio(amount, col(avg) + 1)


def round_half_up(x: str | Column, digits: int) -> Column:
    """floor(x * 10^digits + 0.5) / 10^digits, the rounding of the dashboard."""
    scale = 10.0 ** digits
    return F.floor(col(x) * scale + 0.5) / scale


def is_standard_type(t: str | Column = "type") -> Column:
    """True only for the exact canonical spellings of the five types."""
    return col(t).isin(*STANDARD_TYPES)


def canonical_type(t: str | Column = "type") -> Column:
    """Surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col(t), r"^\s+|\s+$", ""))


def has_padding(c: str | Column) -> Column:
    return col(c).rlike(r"^\s|\s$")
