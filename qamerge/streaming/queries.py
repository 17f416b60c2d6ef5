"""Structured Streaming jobs over raw table streams.

Each job takes a streaming DataFrame of raw rows (any file, Kafka or table
source with the raw schema), runs it to the end of the available input with
its checkpoint under ``root``, and returns the final result read back from
its changelog sink.  Restarting a job with the same ``root`` resumes from the
checkpoint without losing or double-counting rows.

Repeated rows (same ``(ArchiveVersion, Id)``) count once, and no job drops a
row for lateness.  Tallies keep their state in a streaming aggregation.  Jobs
whose earlier results can change in other ways (a post gets new tags, a late
event joins two sessions) store the few columns they need as they arrive, and
each batch writes anew the results of the groups that it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamerge.functions import clean_tag_set, day_start, hour_start, hours_between
from qamerge.model import CURRENT_ROW_ORDER
from qamerge.plans.activity import day_sessions, stitch_sessions
from qamerge.sources.raw import current_rows

KEY = ["ArchiveVersion", "Id"]


def _paths(root: str, name: str) -> tuple[str, str]:
    return f"{root}/{name}/out", f"{root}/{name}/checkpoint"
