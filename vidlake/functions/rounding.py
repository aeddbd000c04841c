"""Rounding as the dashboard shows figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Scale, round to the nearest integer with halves to even, scale back.

    This is how NumPy rounds a float to ``digits`` places: the scaling is done
    in binary floating point first, so 1962 / 3600 = 0.545 becomes 0.55 while
    90 / 3600 = 0.025 becomes 0.02.  Spark's ``round``/``bround`` work on the
    decimal value and differ on such inputs.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
