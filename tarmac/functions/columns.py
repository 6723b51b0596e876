"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a 32-bit integer: an optional sign and ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def strict_int(text) -> Column:
    """Parse text as a 32-bit integer, or null.

    Only an optional sign followed by ASCII digits that fits in 32 bits is an
    integer: ``' 7'``, ``'1.5'``, ``'1e3'``, ``'12a'`` and out-of-range values
    are null. Unlike a plain cast this never trims white space and never raises.
    """
    t = as_col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_bad_int_text(text) -> Column:
    """True when non-empty text other than ``NA`` is not a strict 32-bit integer."""
    t = as_col(text)
    return (
        t.isNotNull()
        & (t != "")
        & (t != "NA")
        & strict_int(t).isNull()
    )
