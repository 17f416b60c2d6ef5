"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_preview(body, chars: int = 100, ellipsis: str = "...") -> Column:
    """The text unchanged up to ``chars`` characters, else its prefix plus an ellipsis.

    Lengths count code points; HTML is kept; NULL stays NULL.
    """
    c = F.col(body) if isinstance(body, str) else body
    return F.when(F.char_length(c) > chars, F.concat(F.substring(c, 1, chars), F.lit(ellipsis))).otherwise(c)
