"""Exact integer arithmetic.

A 64-bit integer squared needs up to 38 decimal digits, and a sum of squares
over a large table overflows any machine integer long before that, while a
double silently rounds.  Decimal(38, 0) is exact up to 10^38, so squares and
sums are computed in it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,0)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def exact_square(column) -> Column:
    """Square of an integer column as decimal(38,0); exact for any bigint."""
    x = _col(column).cast("decimal(19,0)")
    return (x * x).cast(EXACT_TYPE)


def exact_sum_of(column) -> Column:
    """Aggregate: exact sum of an integer (or exact decimal) column.

    NULLs are skipped; no rows, or only NULLs, give NULL.
    """
    return F.sum(_col(column).cast(EXACT_TYPE)).cast(EXACT_TYPE)


def floor_div(numerator, denominator) -> Column:
    """Integer division rounding toward minus infinity; NULL for a zero divisor.

    ``div`` truncates toward zero; when the remainder is non-zero and its sign
    differs from the divisor's, the true quotient lies one below.
    """
    n = _col(numerator)
    d = F.nullif(_col(denominator), F.lit(0))
    q = F.call_function("div", n, d)
    r = n % d
    return F.when((r != 0) & ((r < 0) != (d < 0)), q - 1).otherwise(q)
