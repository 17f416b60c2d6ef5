"""File layouts that make selective reads cheap on Parquet.

Parquet has no secondary indexes; a read skips data through partition
folders, row-group min/max statistics and bloom filters.  The posts layout:

* one folder per ``posttypeid`` (partition pruning on the post type);
* rows range-partitioned and sorted by ``id`` inside each folder, so row
  groups cover narrow id ranges and min/max statistics prune id lookups;
* bloom filters on ``owneruserid`` and ``acceptedanswerid``, whose values are
  scattered across row groups, so point lookups skip row groups that cannot
  hold the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qamerge.sources.published import publication, publish

POSTS_BLOOM_COLUMNS = ["owneruserid", "acceptedanswerid", "id"]


def write_clustered_posts(posts: DataFrame, root: str, table: str = "posts_clustered",
                          files_per_type: int | None = None) -> str:
    """Publish the merged posts table in the pruning-friendly layout; returns the attempt path."""
    spark = posts.sparkSession
    n = files_per_type or int(spark.conf.get("spark.sql.shuffle.partitions"))
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in POSTS_BLOOM_COLUMNS}
    laid_out = posts.repartitionByRange(n, "posttypeid", "id")
    return publish(laid_out, root, table, partition_by=["posttypeid"], sort_within=["posttypeid", "id"],
                   writer_options=options)


def read_clustered_posts(spark: SparkSession, root: str, schema, table: str = "posts_clustered") -> DataFrame:
    """Read the clustered table back with the original column types (partition values included)."""
    pub = publication(spark, root, table)
    return spark.read.schema(schema).parquet(pub["attempt"]).select(*[f.name for f in schema.fields])
