"""Group shingle sets into families (candidate clusters), so that sets in different families are never similar.

This is the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). All sets use one global ordering, rarest shingle first. Every shingle before the first one that two
sets share belongs to only one of them, so similar sets must share a shingle in their prefixes.
Boilerplate is frequent and sorts last, so it only links sets that contain little else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.clusters import find_component_roots
from ratehouse.llm.frames import materialize, materialize_with_cleanup


def families(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``family`` id to each ``paragraph`` based on its distinct ``shingles``.

    Paragraphs with a Jaccard similarity of at least ``threshold`` are in the same family. Singleton
    families are omitted, and duplicate rows count once. Pairs are never enumerated, so the cost is linear.
    """

    def assign_families() -> DataFrame:
        roots = find_component_roots(
            _build_prefix_filter_edges(shingle_sets, threshold)
        )
        return roots.union(roots.select("root", "root").distinct()).toDF(
            "paragraph", "family"
        )

    return materialize_with_cleanup(
        shingle_sets.sparkSession, assign_families, "families"
    )


def _build_prefix_filter_edges(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Link each paragraph to the ``hub`` of every shingle that could be the first it shares with a near duplicate."""
    n_shingles = F.col("n_shingles")
    n_remaining = F.col("n_left")

    def may_be_similar(other_prefix_length: Column | int) -> Column:
        return n_remaining / (n_shingles + other_prefix_length) >= threshold

    exploded = shingle_sets.select(
        "paragraph",
        F.size("shingles").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = materialize(
        exploded.groupBy("shingle").count().filter(F.col("count") > 1), "shared"
    )
    frequency_window = Window.partitionBy("paragraph").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    ranked = exploded.join(shared_shingles, "shingle").withColumn(
        "n_left", F.dense_rank().over(frequency_window)
    )
    prefix_shingles = materialize(
        ranked.filter(may_be_similar(0)).drop("count"), "early"
    )

    earliest = F.min(
        F.struct(
            (n_shingles - n_remaining).alias("n_before"),
            F.col("paragraph").alias("hub"),
        )
    )
    hubs = materialize(
        prefix_shingles.groupBy("shingle").agg(earliest.alias("earliest")), "hubs"
    )
    candidates = prefix_shingles.join(hubs, "shingle").filter(
        may_be_similar(F.col("earliest.n_before"))
    )
    return candidates.select("paragraph", "earliest.hub").distinct()
