"""Exact optimizations for oversized buckets, where all-pairs comparison would be quadratic.

Buckets become oversized in two ways. Dissimilar texts collide on a shared passage, and
`assign_families` separates them. Near-duplicates collide because they are similar, and
`find_cliques` proves that without pairwise comparison. Both take *n-gram sets*: rows with a `node`
and its distinct n-gram hashes, `grams`. Their cost scales with the number of those hashes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    row_number,
    size,
)

from hailstat.llm.components import connected_components, add_root_self_loops
from hailstat.operators.skew import lookup_join
from hailstat.session import checkpointed


def assign_families(ngram_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign a `family` to nodes so that only sets in one family can reach `threshold` similarity.

    Uses prefix filtering (Chaudhuri et al., 2006). With n-grams sorted by descending frequency, the
    last one shared by two similar sets has a relative rank of at least `threshold` in both.
    Families are the connected components over those rare n-grams. Nodes sharing none are omitted.
    """
    occurrences = ngram_sets.select("node", size("grams").alias("size"), "grams")
    occurrences = occurrences.select("node", "size", explode("grams").alias("gram"))
    shared_ngrams = occurrences.groupBy("gram").count().filter("count > 1")
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "gram"))
    rare_ngrams = checkpointed(
        lookup_join(occurrences, shared_ngrams, ["gram"], spread_by="node")
        .withColumn("depth", rank / col("size"))
        .filter(col("depth") >= threshold)
        .select("node", "gram")
    )
    roots = rare_ngrams.groupBy("gram").agg(F.min("node").alias("root"))
    components = connected_components(
        lookup_join(rare_ngrams, roots, ["gram"], spread_by="node")
    )
    return add_root_self_loops(components).withColumnRenamed("root", "family")


def find_cliques(ngram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return a subset of each `family` whose pairwise similarity is at least `threshold`.

    A family's *core* is the n-grams present in most of its sets, so it is at most twice their mean
    size. Jaccard distance obeys the triangle inequality: sets within half the allowed distance of
    the core are within the allowed distance of each other.
    """
    ngram_sets = checkpointed(ngram_sets)
    ngram_counts = (
        ngram_sets.select("family", explode("grams").alias("gram"))
        .groupBy("family", "gram")
        .count()
    )
    majority_thresholds = ngram_sets.groupBy("family").agg(
        (count("*") / 2).alias("half")
    )
    cores = (
        lookup_join(
            ngram_counts.filter("count > 1"),
            majority_thresholds,
            ["family"],
            spread_by="gram",
        )
        .filter("count > half")
        .groupBy("family")
        .agg(collect_list("gram").alias("core"))
    )
    similarity = size(array_intersect("grams", "core")) / size(
        array_union("grams", "core")
    )
    sets_with_core = lookup_join(ngram_sets, cores, ["family"], spread_by="node")
    return sets_with_core.filter(similarity > (1 + threshold) / 2).drop("core")
