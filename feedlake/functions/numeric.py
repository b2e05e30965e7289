"""Exact decimal results.

The warehouse reports ratios rounded half away from zero to two decimals.
Rounding a double can land on the wrong side of a half, so ratios of
integers are rounded with integer arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integral division of longs (SQL ``a div b``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def ratio_2dp(n: Column, d: Column, scale: str = "decimal(12,2)") -> Column:
    """n / d rounded half away from zero to 2 decimals; null when d is 0 or null.

    round(100|n|/|d|) is floor((200|n| + |d|) / 2|d|), all in longs.
    """
    n = n.cast("long")
    d = d.cast("long")
    q = int_div(F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed.cast("decimal(20,0)") / F.lit(100)).cast(scale))


def round_2dp(x: Column, scale: str = "decimal(12,2)") -> Column:
    """Round a decimal or double half away from zero to 2 decimals."""
    return F.round(x, 2).cast(scale)
