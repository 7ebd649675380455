"""Decimal rounding of doubles by their exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude a value rounds to zero at two decimals or fewer.
_TINY = 2.0**-9
# From this magnitude q/10^d no longer fits a double exactly; fall back to bround.
_LARGE = 2.0**46


def round_settled(x: Column, decimals: int) -> Column:
    """Round half up, but first to three more decimals, so that the last bits of
    a mean, which depend on the order of its terms, do not decide a tie."""
    return F.round(F.round(x, decimals + 3), decimals)


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """Nearest multiple of 10^-decimals to the double's exact binary value.

    An exact tie goes to the even last digit, so 21.125 gives 21.12, and
    2.675, stored just below 2.675, gives 2.67. The result is the nearest
    double to that decimal. NaN, infinities and null pass through.

    Spark's own round/bround work on the shortest decimal text of the double
    and so round 2.675 up; this stays exact with integer arithmetic: scale |x|
    by a power of two into a 55-bit integer N (exact), multiply by 10^d and
    split off the remainder with shifts.
    """
    if decimals not in (0, 1, 2):
        raise ValueError("decimals must be 0, 1 or 2")
    scale = 10**decimals
    a = F.abs(x)
    k = (F.lit(53) - F.floor(F.log2(a))).cast("int")
    n = (a * F.pow(F.lit(2.0), k)).cast("long")
    m = n * F.lit(scale).cast("long")
    q0 = F.call_function("shiftright", m, k)
    rem = m - F.call_function("shiftleft", q0, k)
    half = F.call_function("shiftleft", F.lit(1).cast("long"), k - 1)
    up = (rem > half) | ((rem == half) & (F.pmod(q0, F.lit(2).cast("long")) == 1))
    q = q0 + F.when(up, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
    magnitude = q.cast("double") / F.lit(float(scale))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (a == F.lit(float("inf"))), x)
        .when(a >= F.lit(_LARGE), F.bround(x, decimals))
        .when(a < F.lit(_TINY), x * F.lit(0.0))
        .otherwise(F.signum(x) * magnitude)
    )
