"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x, places: int) -> Column:
    """Round half away from zero on the decimal value, returned as a double.

    Going through ``decimal(38,12)`` rounds 1.005 to 1.01 the way a
    ``numeric`` rounding does, instead of by the binary value of the double.
    """
    return F.round(_col(x).cast("decimal(38,12)"), places).cast("double")


def clamp_non_negative(x) -> Column:
    """``GREATEST(x, 0)``: negatives and NULL become 0."""
    return F.greatest(_col(x), F.lit(0.0))


def safe_correlation(cov, sd_x, sd_y) -> Column:
    """cov / (sd_x * sd_y), NULL when either deviation is zero."""
    return F.try_divide(_col(cov), _col(sd_x) * _col(sd_y))
