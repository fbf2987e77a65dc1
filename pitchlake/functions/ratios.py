"""Ratio expressions with division-by-zero handling and consistent rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning null unless the denominator is positive."""
    return F.expr(f"if(({denominator}) > 0, ({numerator}) / ({denominator}), NULL)")


def rounded_ratio(numerator: str, denominator: str, digits: int = 2) -> Column:
    """Divide two integer expressions and round half up, returning null if the denominator is 0.

    Uses decimal division because 57 / 200 is slightly below 0.285 in binary floating point.
    """
    operands = ", ".join(
        f"CAST({operand} AS DECIMAL(19, 0))" for operand in (numerator, denominator)
    )
    return F.expr(f"double(round(try_divide({operands}), {digits}))")
