"""Graph analytics: duplicate clusters, link importance, user communities and tag communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamerge.operators.graph import connected_components, label_propagation, pagerank
from qamerge.plans.tag_stats import tag_jaccard_similarity
from qamerge.sources.raw import child_rows, current_posts


def _link_edges(links: DataFrame, posts: DataFrame, link_types: list[int] | None) -> DataFrame:
    """Distinct (archiveversion, src, dst) links whose both ends are posts of the archive."""
    keys = posts.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("pid"))
    sel = links.where(F.col("PostId").isNotNull() & F.col("RelatedPostId").isNotNull()
                      & (F.col("PostId") != F.col("RelatedPostId")))
    if link_types:
        sel = sel.where(F.col("LinkTypeId").isin(link_types))
    e = sel.select(F.col("ArchiveVersion").alias("archiveversion"), F.col("PostId").alias("src"),
                   F.col("RelatedPostId").alias("dst")).distinct()
    return (e.join(keys.withColumnRenamed("pid", "src"), ["archiveversion", "src"], "left_semi")
            .join(keys.withColumnRenamed("pid", "dst"), ["archiveversion", "dst"], "left_semi"))


def _components(edges: DataFrame, node_name: str, comp_name: str, size_name: str) -> DataFrame:
    comps = connected_components(edges, group="archiveversion")
    sizes = comps.groupBy("archiveversion", "component").agg(F.count(F.lit(1)).alias(size_name))
    return (comps.join(sizes, ["archiveversion", "component"])
            .select("archiveversion", F.col("node").alias(node_name), F.col("component").alias(comp_name),
                    size_name))


def duplicate_clusters(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Clusters of questions joined by duplicate links in either direction."""
    return _components(_link_edges(links, posts, [3]), "post_id", "cluster_id", "cluster_size")


def post_link_rank(links: DataFrame, posts: DataFrame) -> DataFrame:
    """PageRank of posts over the directed post-link graph of each archive."""
    ranks = pagerank(_link_edges(links, posts, None), group="archiveversion")
    return ranks.select("archiveversion", F.col("node").alias("post_id"), "rank")


def user_interaction_components(posts: DataFrame) -> DataFrame:
    """Communities of users linked by answering each other's questions."""
    answers = posts.where((F.col("PostTypeId") == 2) & F.col("OwnerUserId").isNotNull()
                          & F.col("ParentId").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("ParentId").alias("qid"),
        F.col("OwnerUserId").alias("src"))
    askers = posts.where((F.col("PostTypeId") == 1) & F.col("OwnerUserId").isNotNull()).select(
        F.col("ArchiveVersion").alias("archiveversion"), F.col("Id").alias("qid"), F.col("OwnerUserId").alias("dst"))
    edges = (answers.join(askers, ["archiveversion", "qid"]).where(F.col("src") != F.col("dst"))
             .select("archiveversion", "src", "dst").distinct())
    return _components(edges, "user_id", "component_id", "component_size")


def tag_communities(posts: DataFrame) -> DataFrame:
    """Tag communities by weighted label propagation over tag co-occurrence.

    Edges are weighted by the Jaccard similarity of the two tags' question
    sets rather than raw counts, so a tag carried by a large share of all
    questions does not pull every other tag into its community.  Returns
    tag, community (the label tag naming the community), community_size and
    the tag's total edge weight.
    """
    pairs = tag_jaccard_similarity(posts).select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"),
                                                 F.col("jaccard").alias("weight"))
    labels = label_propagation(pairs)
    strength = (pairs.select(F.col("src").alias("tag"), "weight")
                .unionByName(pairs.select(F.col("dst").alias("tag"), "weight"))
                .groupBy("tag").agg(F.sum("weight").alias("weight")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return (labels.join(sizes, "label").withColumnRenamed("node", "tag").join(strength, "tag")
            .select("tag", F.col("label").alias("community"), "community_size", "weight"))


# Jobs over a folder of raw tables.

def duplicate_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_clusters(child_rows(spark, sf_dir, "qa_post_links"), current_posts(spark, sf_dir))


def post_link_rank_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return post_link_rank(child_rows(spark, sf_dir, "qa_post_links"), current_posts(spark, sf_dir))


def user_interaction_components_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return user_interaction_components(current_posts(spark, sf_dir))


def tag_communities_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tag_communities(current_posts(spark, sf_dir))
