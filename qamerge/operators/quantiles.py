"""Exact quantiles of groups of any size.

Different values are counted, and the counts sorted over all tasks.  Totals per
slice of a group tell which slices hold the wanted places, and only inside
those are counts added up value by value.  So even one group of all rows is
spread over every task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qamerge.session import shared_dir


def exact_quantiles(values: DataFrame, group: list[str], value: str, shares: list[float]) -> DataFrame:
    """(group..., n, lowest, q0, q1, ..., highest), interpolated linearly between neighbours.

    Null values are left out, as are groups without any other.  Group columns
    must not be null.
    """
    spark = values.sparkSession
    shared_dir(spark)
    counts = values.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("times"))
    # The checkpoint fixes which slice holds which values.
    sliced = (counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *group, "v")
              .withColumn("slice", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy(*group, "slice").agg(F.sum("times").alias("held"), F.min("v").alias("low"), F.max("v").alias("high"))
              .withColumn("ahead", F.coalesce(F.sum("held").over(before), F.lit(0))))
    totals = slices.groupBy(*group).agg(F.sum("held").alias("n"), F.min("low").alias("lowest"), F.max("high").alias("highest"))
    place = [F.lit(p) * (F.col("n") - 1) for p in shares]
    ends = F.array_distinct(F.array(*[f(x).cast("long") for x in place for f in (F.floor, F.ceil)]))
    here = F.filter(ends, lambda k: (k >= F.col("ahead")) & (k < F.col("ahead") + F.col("held")))
    wanted = (slices.join(totals.select(*group, "n"), group).select(*group, "slice", "ahead", here.alias("places"))
              .where(F.size("places") > 0))
    upto = Window.partitionBy(*group, "slice").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    passed = (sliced.join(wanted, [*group, "slice"]).withColumn("end", F.col("ahead") + F.sum("times").over(upto)))
    hits = F.filter("places", lambda k: (k < F.col("end")) & (k >= F.col("end") - F.col("times")))
    found = (passed.select(*group, "v", F.explode(hits).alias("place")).groupBy(*group)
             .agg(F.map_from_entries(F.collect_list(F.struct("place", "v"))).alias("at")))
    at = lambda k: F.element_at("at", k.cast("long"))
    quantiles = [(at(F.floor(x)) + (at(F.ceil(x)) - at(F.floor(x))) * (x - F.floor(x))).alias(f"q{i}") for i, x in enumerate(place)]
    return totals.join(found, group).select(*group, "n", "lowest", *quantiles, "highest")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
