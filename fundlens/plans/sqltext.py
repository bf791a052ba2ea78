"""Small SQL-text builders for the DuckDB statements that restate each job.

DuckDB divides decimals as doubles, so exact half-away-from-zero rounding of a
ratio is written with scaled integers: for integers n and d > 0,
round(n / d, 4) = sign(n) * floor((2 * |n| * 10^4 + d) / (2 * d)) / 10^4.
"""

from __future__ import annotations


def scaled(expr: str, places: int = 4) -> str:
    """A decimal of ``places`` decimals as an exact integer count of its last unit."""
    return f"CAST(({expr}) * {10 ** places} AS HUGEINT)"


def round_ratio4(num: str, den: str) -> str:
    """round(num / den, 4) as DECIMAL(18,4), num and den integers, den > 0."""
    return (
        f"CAST(CAST(sign({num}) * ((2 * abs({num}) * 10000 + ({den})) // (2 * ({den}))) AS DECIMAL(18,0)) "
        f"* 0.0001 AS DECIMAL(18,4))"
    )


def product_return4(product: str) -> str:
    """Compound return from a double growth product, snapped and rounded to 4 places."""
    return f"CAST(round(CAST(({product}) - 1 AS DECIMAL(28,10)), 4) AS DECIMAL(18,4))"


def product_percent2(product: str) -> str:
    """Compound return in percent from a double growth product, rounded to 2 places."""
    return f"CAST(round(CAST(({product}) - 1 AS DECIMAL(28,10)) * 100, 2) AS DECIMAL(20,2))"
