"""Typed numeric expressions: casts, exact decimal returns and compounding.

Returns are divided as decimals, never as doubles: 200.00 to 200.01 is a return
of 0.0001 in decimal arithmetic and 0.0 after a double round trip. Types are
kept narrow on purpose, because Spark cuts the scale of a decimal division once
the operands' precision gets close to 38 digits, and the result would then be
rounded twice.

Compounded products (``prod(1 + r)``) are long products of 4-place factors and
do not fit 38 decimal digits, so they are computed in double precision and then
snapped to 10 decimal places before the final half-away-from-zero rounding.
The snap puts products that are exactly on a rounding tie (common for short
products such as 1.1 x 1.0005) back on the tie, so they round like the exact
value would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(12,4)"
VALUE = "decimal(16,2)"
VOLUME_SUM = "decimal(26,2)"
RATE = "decimal(5,2)"
MONTHLY_RATE = "decimal(6,4)"
RETURN = "decimal(18,4)"
PERCENT = "decimal(20,2)"
SNAP = "decimal(28,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one() -> Column:
    """Decimal literal 1 of precision 1, so it does not widen the other operand."""
    return F.lit(1).cast("decimal(1,0)")


def typed(c, dtype: str, strict: bool = True) -> Column:
    """Cast text to a type. Strict casts fail the job on bad text or overflow."""
    c = _col(c)
    return c.cast(dtype) if strict else c.try_cast(dtype)


def period_return(price, previous, strict: bool = True) -> Column:
    """round((price - previous) / previous, 4), exact, half away from zero.

    A zero previous price fails the job when strict and gives NULL otherwise.
    """
    price, previous = _col(price), _col(previous)
    diff = price - previous
    ratio = diff / previous if strict else F.try_divide(diff, previous)
    return F.round(ratio, 4).cast(RETURN)


def fisher_real_return(nominal, inflation) -> Column:
    """round((1 + nominal) / (1 + inflation) - 1, 4) from the rounded inputs."""
    ratio = (one() + _col(nominal)) / (one() + _col(inflation))
    return F.round(ratio - one(), 4).cast(RETURN)


def excess_return(nominal, benchmark) -> Column:
    """Plain difference of two returns, no beta."""
    return F.round(_col(nominal) - _col(benchmark), 4).cast(RETURN)


def monthly_from_annual(annual_pct) -> Column:
    """De-annualise a year-on-year percentage: round((1 + f/100)^(1/12) - 1, 4).

    The base is formed exactly in decimal and converted to double once; the
    exponent is the double nearest to 1/12 (never the decimal 0.083333).
    """
    base = ((F.lit(100).cast("decimal(3,0)") + _col(annual_pct)) / F.lit(100).cast("decimal(3,0)")).cast("double")
    return F.round(F.pow(base, F.lit(1.0 / 12.0)) - F.lit(1.0), 4).cast(MONTHLY_RATE)


def growth_factor(r) -> Column:
    """1 + r as a double, the factor multiplied when compounding."""
    return F.lit(1.0) + _col(r).cast("double")


def compounded(r) -> Column:
    """Aggregate: product of (1 + r) over non-NULL r; NULL when there are none."""
    return F.product(growth_factor(r))


def snapped(product) -> Column:
    """Product minus one, snapped to 10 decimal places."""
    return (_col(product) - F.lit(1.0)).cast(SNAP)


def product_return(product) -> Column:
    """Compound return from a growth product, rounded half away from zero to 4 places."""
    return F.round(snapped(product), 4).cast(RETURN)


def product_percent(product) -> Column:
    """Compound return in percent from a growth product, rounded to 2 places."""
    return F.round(snapped(product) * F.lit(100).cast("decimal(3,0)"), 2).cast(PERCENT)


def money(amount, product) -> Column:
    """Final value of an amount grown by an unrounded product, to 2 places.

    The product of doubles is snapped to 7 places first, so that exact half
    cents round up as they would in decimal arithmetic.
    """
    return F.round((_col(amount) * _col(product)).cast("decimal(38,7)"), 2).cast("double")
