"""Exact decimal rounding of doubles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` (a lambda binding, not a copied subtree)."""
    return F.get(F.transform(F.array(value), body), 0)


# Per digit count, t such that 2**-t lies below half a unit of the last digit.
_ZERO_EXPONENT = {0: 1, 1: 5, 2: 8}


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even, judged on the exact binary value.

    ``0.125`` gives ``0.12`` (an exact tie, to even) and ``1.005`` gives ``1.0``
    (its binary value lies below the half). Spark's ``round`` and ``bround``
    first print the double in shortest decimal form and so round ``1.005`` up.

    With ``k = 53 - floor(log2 |x|)``, ``|x| * 2**k`` is an exact integer ``N``
    below 2**55 (scaling by a power of two is exact, and an off-by-one
    logarithm only doubles ``N``). Then ``|x| * 10**digits`` is
    ``N * 10**digits / 2**k``, whose floor and remainder come from exact 64-bit
    shifts. Supports 0 to 2 digits, which keeps ``N * 10**digits`` below 2**63.
    """
    if not 0 <= digits <= 2:
        raise ValueError("round_half_even supports 0 to 2 digits")
    scale = 10 ** digits
    x = _col(c)

    def exact(a: Column) -> Column:
        def with_k(k: Column) -> Column:
            def with_n(n: Column) -> Column:
                def with_q(q: Column) -> Column:
                    r = n - F.call_function("shiftleft", q, k)
                    half = F.call_function("shiftleft", F.lit(1).cast("bigint"), k - 1)
                    up = (r > half) | ((r == half) & (q % 2 == 1))
                    return (q + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(scale))
                return let(F.call_function("shiftright", n, k), with_q)
            return let((a * F.pow(F.lit(2.0), k)).cast("bigint") * F.lit(scale), with_n)
        return let((F.lit(53) - F.floor(F.log2(a))).cast("int"), with_k)

    def rounded(v: Column) -> Column:
        a = F.abs(v)
        # Below 2**-t a value is under half a unit of the last digit and
        # rounds to zero; from 2**-t up, k stays at most 62.
        return (F.when(F.isnan(v) | (a == float("inf")) | (a == 0), v)
                .when(a < F.lit(2.0 ** -_ZERO_EXPONENT[digits]), v * F.lit(0.0))
                .when(a >= F.lit(2.0 ** 53), v)
                .otherwise(F.signum(v) * let(a, exact)))
    return F.when(x.isNotNull(), let(x.cast("double"), rounded))
