"""Lenient number parsing.

Observation measures arrive as text that may be padded, empty, ``n/a`` or use a
decimal comma.  The job must never fail on such a value: bad text becomes NULL
and the row is kept.  ``try_cast`` gives exactly that, independent of the
session's ANSI setting (a plain ``cast`` raises on bad input when ANSI mode is
on, which is the default since Spark 4).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_number(column, dtype: str = "float") -> Column:
    """Parse text as a ``float`` (32-bit) or ``double`` (64-bit), or NULL.

    Accepts surrounding white space, a sign, decimal and exponent notation,
    and NaN / Infinity / inf in any case.  Values beyond the type's range become
    signed Infinity, values below its precision become 0.  Anything else,
    including empty text, becomes NULL.
    """
    if dtype not in ("float", "double"):
        raise ValueError(f"dtype must be 'float' or 'double', not {dtype!r}")
    col = F.col(column) if isinstance(column, str) else column
    return col.try_cast(dtype)


def is_finite(col: Column) -> Column:
    """True when ``col`` is a number that is neither NaN nor infinite."""
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )
