"""Weights: component sums, the two kinds of rounding, and exact decimal tonnage.

Two roundings meet in this domain and must not be mixed up:

* the reconciliation check rounds binary doubles to cents half-to-even
  (``rint(x * 100) / 100``), so a sum like 3.3 + 0.935 can disagree with a recorded
  4.235 purely through floating-point error;
* reports sum weights exactly as decimals (each weight taken to 6 places) and
  round the result half away from zero only at the end, so totals do not depend on
  partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HE = "high_explosives_weight_tons"
INC = "incendiary_devices_weight_tons"
FRAG = "fragmentation_devices_weight_tons"
TOTAL = "total_weight_tons"
COMPONENTS = (HE, INC, FRAG)
WEIGHTS = (HE, INC, FRAG, TOTAL)

# Exact tonnage type: each weight taken to 6 decimals, 22 integer digits.
TONS_DECIMAL = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def component_sum(*parts: Column | str) -> Column:
    """Row sum of the components in double, nulls counted as 0 (all null gives 0),
    added left to right."""
    cols = [F.coalesce(_col(p).cast("double"), F.lit(0.0)) for p in (parts or COMPONENTS)]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def round_binary(value: Column | str, scale: int = 2) -> Column:
    """Round a double the binary way: scale, round half to even, unscale."""
    factor = float(10 ** scale)
    return F.rint(_col(value) * F.lit(factor)) / F.lit(factor)


def exact_tons(value: Column | str) -> Column:
    """A weight as an exact decimal with 6 places (null stays null)."""
    return _col(value).cast(TONS_DECIMAL)


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.round(_col(value), scale).cast("double")


def _unscaled(value: Column) -> Column:
    """An exact decimal with at most 6 places as an integral decimal of micro-units."""
    return (value.cast("decimal(38,6)") * F.lit(1_000_000)).cast("decimal(38,0)")


def round_ratio_half_up(numerator: Column | str, denominator: Column | str,
                        scale: int = 2, multiplier: int = 1) -> Column:
    """``numerator * multiplier / denominator`` rounded half away from zero to
    ``scale`` places, computed exactly in integer arithmetic.

    Both inputs are exact decimals (at most 6 places) or integers. Null when either
    is null or the denominator is 0. Decimal division in Spark keeps only a few
    places once precision runs out, and rounding that intermediate again can move
    a result across a half-cent; the integer quotient and remainder used here
    cannot.
    """
    num = _unscaled(_col(numerator))
    den = _unscaled(_col(denominator))
    factor = 10 ** scale * multiplier
    a = F.abs(num) * F.lit(factor)
    b = F.abs(den)
    a = a.cast("decimal(38,0)")
    q = F.floor(a / b).cast("decimal(38,0)")
    # Correct the floor for any rounding in the decimal division above.
    r = a - q * b
    q = F.when(r < 0, q - 1).when(r >= b, q + 1).otherwise(q)
    r = a - q * b
    q = F.when(r * 2 >= b, q + 1).otherwise(q)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    result = (q * sign).cast("double") / F.lit(float(10 ** scale))
    return F.when(den != 0, result)
