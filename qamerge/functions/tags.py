"""Tag strings.

A question stores its tags as one string in ``|a|b|c|`` form.  Queries read
it in two ways: as the raw token list (outer pipes removed, split on ``|``,
empty and repeated tokens kept), which is how the tag-pair statistics weight
a question, and as a clean set (empty and blank tokens dropped, each tag once),
which is how per-tag counts see it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tag_tokens(tags) -> Column:
    """Tokens of a tag string: outer pipes trimmed, split on ``|``.

    NULL or a string of pipes only gives NULL (no tokens), like splitting
    ``NULLIF(trim(both '|' from s), '')``.
    """
    trimmed = F.btrim(_col(tags), F.lit("|"))
    return F.when(trimmed != F.lit(""), F.split(trimmed, "[|]"))


def tag_token_count(tags) -> Column:
    """Number of raw tokens, empty and repeated ones included (0 when none)."""
    return F.coalesce(F.size(raw_tag_tokens(tags)), F.lit(0)).cast("int")


def clean_tag_set(tags) -> Column:
    """Distinct non-blank tokens, kept exactly as written (case matters)."""
    tokens = raw_tag_tokens(tags)
    return F.array_distinct(F.filter(tokens, lambda t: F.trim(t) != F.lit("")))


def anchor_pattern(tag: str) -> str:
    """The delimited form ``|tag|`` used for whole-tag, case-sensitive matching."""
    return f"|{tag}|"


def has_tag(tags, tag) -> Column:
    """Whole-tag membership, literal (``_`` and ``%`` are not wildcards)."""
    needle = F.lit(anchor_pattern(tag)) if isinstance(tag, str) else F.concat(F.lit("|"), tag, F.lit("|"))
    return _col(tags).contains(needle)
