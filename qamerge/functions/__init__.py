"""Column helpers shared by the jobs; each returns a Spark ``Column``."""

from qamerge.functions.numeric import clamp_non_negative, round_half_away, safe_correlation
from qamerge.functions.tags import anchor_pattern, clean_tag_set, has_tag, raw_tag_tokens, tag_token_count
from qamerge.functions.temporal import (day_start, from_event_time, hour_start, hours_between, micros_between,
                                        month_start, to_event_time)
from qamerge.functions.text import text_preview

__all__ = [
    "anchor_pattern", "clamp_non_negative", "clean_tag_set", "day_start", "has_tag", "hour_start",
    "hours_between", "micros_between", "month_start", "raw_tag_tokens", "round_half_away",
    "safe_correlation", "tag_token_count", "text_preview", "to_event_time", "from_event_time",
]
