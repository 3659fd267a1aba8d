"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant; the session time zone is UTC (see ``kassa.session``)."""
    return F.to_date(col(c))


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing spaces only (not tabs or other blanks)."""
    return F.trim(col(c))


def normalised(c: str, how: str) -> Column:
    """Staging form of a text column: trimmed, then lower- or upper-cased."""
    base = trimmed(c)
    if how == "lower":
        return F.lower(base)
    if how == "upper":
        return F.upper(base)
    return base


def later_of(*cols: str | Column) -> Column:
    """Greatest of the given instants; nulls are skipped as long as one is present."""
    return F.greatest(*[col(c) for c in cols])


def money(c: str | Column, precision: int = 14) -> Column:
    """Exact money at two decimals; a value that does not fit is an error (ANSI mode)."""
    return col(c).cast(T.DecimalType(precision, 2))


def as_int(c: str | Column) -> Column:
    return col(c).cast(T.IntegerType())


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """A share of two counts as decimal(10,4), rounded half away from zero; null on 0.

    Counts become decimal(20,0); Spark's decimal division then keeps at least 18
    fractional digits, so the final rounding is exact for denominators below 10^17.
    """
    num = col(numerator).cast(T.DecimalType(20, 0))
    den = col(denominator).cast(T.DecimalType(20, 0))
    return F.try_divide(num, den).cast(T.DecimalType(10, 4))


def mean_money(total: str | Column, count: str | Column, precision: int = 16) -> Column:
    """Mean of money values from their exact sum and count, rounded once to cents.

    The sum becomes decimal(24,2) and the count decimal(10,0), so Spark's decimal
    division keeps 13 fractional digits; a second rounding could only matter for counts
    above 10^11, beyond any integer count.
    """
    den = col(count).cast(T.DecimalType(10, 0))
    return F.try_divide(col(total).cast(T.DecimalType(24, 2)), den).cast(T.DecimalType(precision, 2))


def date_key(prefix: str | Column, day: str | Column) -> Column:
    """``<prefix>-yyyy-MM-dd``; null when either part is null."""
    return F.concat(col(prefix).cast("string"), F.lit("-"), F.date_format(col(day), "yyyy-MM-dd"))
