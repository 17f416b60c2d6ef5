"""qamerge: merge question-and-answer site exports on Spark and analyse them.

The package reads raw site exports (XML dump lines or their Parquet
equivalents), issues dense surrogate ids across archives whose original ids
overlap, rewrites every foreign key, validates the merged tables and answers
analytical questions over them.  Everything is expressed with the DataFrame
API so that Catalyst plans the joins, aggregations and shuffles.

Sub-packages:

* ``sources``    readers and writers: raw tables, XML dump lines, JDBC, layout.
* ``functions``  column helpers (tag tokens, previews, hour arithmetic, rounding).
* ``operators``  reusable DataFrame operators (current rows, dense keys,
                 foreign-key remaps, integrity checks, graph algorithms).
* ``plans``      the jobs: migration, analytics, profiling, sketches, models.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["model", "session"]
