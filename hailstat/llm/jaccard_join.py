"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed into one *node* before any comparison.
2. Band hashes are shuffled, and hot buckets are split into families (see `crowds`). A bucket's
   *leader* is its minimum node ID. Buckets with the same leader form a *group*, so each text is
   shuffled once per group instead of once per band.
3. Large groups are partitioned into blocks. Each task takes a *tile* (one block or a pair of
   blocks) and verifies its candidates against their full n-gram sets. A pair is counted only in the
   first band where it collides.
4. Tiles return link counts and a spanning forest instead of all pairs. The forest's connected
   components are the near-duplicate classes.

Links within a family's clique are counted without pairwise comparison; only near duplicates outside
the clique are compared with all other members. Computing classes alone is cheaper still: members
already known to be in their leader's class are not compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hailstat.functions.numbers import ColumnOrName, column
from hailstat.llm.arrays import (
    to_list_array,
    list_lengths,
    segment_ids,
    chunk_text_batches,
)
from hailstat.llm.components import connected_components, add_root_self_loops
from hailstat.llm.corpus import (
    KEY,
    KEY_DDL,
    add_doc_keys,
    limit_arrow_batches,
    restore_columns,
)
from hailstat.llm.crowds import find_cliques, assign_families
from hailstat.llm.minhash import Banding, jaccard_matrix, ngram_hashes
from hailstat.operators.skew import lookup_join
from hailstat.session import checkpointed

# Approximate maximum n-grams per block. A minimum weight per text also caps a block's row count.
BLOCK_NGRAMS = 400_000
_LEAST_WEIGHT = 500
# Buckets with more blocks than this are hot. Up to this size, comparing all pairs is cheaper.
CROWD_BLOCKS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word `n`-gram Jaccard similarity is at least `threshold`.

    LSH bands and rows are chosen, within `max_hashes`, so that a pair exactly at the threshold is
    found with probability `recall`. More similar pairs have higher recall. There are no false
    positives.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, `n_links` and `n_copies` to each document.

    `class_id` is the minimum ID in the document's connected component. `n_links` counts the other
    rows that meet the similarity threshold, and `n_copies` counts those with identical words,
    ignoring case and whitespace differences. A text with fewer than `n` words is linked only to its
    exact duplicates. Null, empty and blank texts are duplicates of each other, as are repeated
    rows. A null ID is treated as the maximum bigint. Texts are never truncated, and empty input
    produces empty output.
    """
    graph = _CandidateGraph(docs, similarity)
    clique_links = graph.proven()
    flagged = checkpointed(
        graph.members.join(clique_links.drop("links"), "node", "left")
    )
    tiles = _tiles(flagged, settled=col("in_family") & col("root").isNotNull())
    tile_links = graph.verified(tiles, clique=coalesce("root", "node"))
    all_links = checkpointed(
        tile_links.select(*clique_links.columns).union(clique_links)
    )
    link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = graph.classes(all_links).join(link_counts, "node", "left")
    results = nodes.select(
        "digest", col("first.doc").alias("class_id"), "copies", "links"
    )
    linked = results.filter("copies > 1 OR links > 0")
    doc_digests = graph.signatures.select(*KEY, "digest")
    per_doc = lookup_join(
        doc_digests, linked, ["digest"], spread_by="doc"
    ).dropDuplicates(KEY)
    n_copies = coalesce(col("copies") - 1, lit(0))
    return restore_columns(
        graph.rows.join(per_doc, KEY, "left"),
        docs,
        class_id=coalesce("class_id", "doc"),
        n_links=n_copies + coalesce("links", lit(0)),
        n_copies=n_copies,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, the one with the minimum ID, per class found by `jaccard_join`."""
    graph = _CandidateGraph(docs, similarity)
    leader_matches = graph.verified(_tiles_with_leader(graph.members)).filter(
        "root = leader"
    )
    leader_links = checkpointed(
        leader_matches.select("leader", "node", "root").distinct()
    )
    flagged = checkpointed(graph.members.join(leader_links, ["leader", "node"], "left"))
    remaining_links = graph.verified(_tiles(flagged, settled=col("root").isNotNull()))
    classes = graph.classes(
        remaining_links.select(*leader_links.columns).union(leader_links)
    )
    canonical_keys = classes.filter(col("first") == struct(*KEY)).select(*KEY)
    return restore_columns(
        graph.rows.dropDuplicates(KEY).join(canonical_keys, KEY), docs
    )


class _CandidateGraph:
    """LSH candidate graph with one node per distinct text, organized into candidate groups."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        limit_arrow_batches(docs.sparkSession)
        self.similarity = similarity
        self.rows = add_doc_keys(docs)
        self.signatures = checkpointed(_compute_signatures(self.rows, similarity))
        self.nodes = checkpointed(_build_nodes(self.signatures))

        entries = checkpointed(_filter_shared_buckets(_explode_bands(self.nodes)))
        is_hot = col("load") > CROWD_BLOCKS * BLOCK_NGRAMS
        hot_entries = entries.filter(is_hot)
        self._related = None
        if not hot_entries.isEmpty():
            ngram_sets = checkpointed(
                _ngram_sets(self._texts_of(hot_entries), similarity.n)
            )
            families = assign_families(ngram_sets, similarity.threshold)
            self._related = ngram_sets.join(families, "node")
            entries = entries.filter(~is_hot).unionByName(
                _split_buckets_by_family(hot_entries, families)
            )
        self.members = checkpointed(_get_group_members(entries))
        self._texts = self._texts_of(self.members)

    def proven(self) -> DataFrame:
        """Return each clique member with its clique's minimum node and its in-clique `links`."""
        if self._related is None:
            return self.nodes.limit(0).selectExpr("node", "node AS root", "0L AS links")
        cliques = find_cliques(self._related, self.similarity.threshold).select(
            "node", "family"
        )
        cliques = checkpointed(
            cliques.join(self.nodes.select("node", "copies"), "node")
        )
        totals = cliques.groupBy("family").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
        with_totals = lookup_join(cliques, totals, ["family"], spread_by="node")
        return with_totals.selectExpr("node", "root", "total - copies AS links")

    def verified(self, tiles: DataFrame, clique: ColumnOrName = "node") -> DataFrame:
        """Return each linked node's `links` count and minimum reachable node, per tile.

        Links between nodes with the same `clique` are not counted.
        """
        similarity = self.similarity
        return (
            self._texts.join(self.nodes.select("node", "copies", "bands"), "node")
            .join(tiles, "node")
            .withColumn("clique", column(clique))
            .withColumn("partner", explode("partners"))
            .drop("partners")
            .groupBy("leader", least("block", "partner"), greatest("block", "partner"))
            .applyInArrow(
                lambda tile: _verify_candidates(tile, similarity),
                "leader bigint, node bigint, root bigint, links bigint",
            )
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Return all nodes with `first`, the minimum document key in their connected component."""
        components = add_root_self_loops(connected_components(links))
        keyed = checkpointed(components.join(self.nodes.select("node", *KEY), "node"))
        min_keys = keyed.groupBy("root").agg(F.min(struct(*KEY)).alias("first"))
        labels = lookup_join(keyed, min_keys, ["root"], spread_by="node").select(
            "node", "first"
        )
        nodes = self.nodes.join(labels, "node", "left")
        return nodes.withColumn("first", coalesce("first", struct(*KEY)))

    def _texts_of(self, members: DataFrame) -> DataFrame:
        member_keys = self.nodes.join(members, "node", "left_semi").select(*KEY, "node")
        texts = lookup_join(
            self.rows.select(*KEY, "text"), member_keys, KEY, spread_by="text"
        )
        return texts.select("node", "text").dropDuplicates(["node"])


def _compute_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = Banding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            offsets, hashes = ngram_hashes(chunk["text"], similarity.n)
            bands = banding.band_hashes(offsets, hashes)
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in KEY},
                    "digest": [
                        xxhash.xxh3_128_digest(h)
                        for h in np.split(hashes, offsets[1:-1])
                    ],
                    "size": np.diff(offsets),
                    "bands": to_list_array(
                        np.arange(len(offsets)) * banding.bands, bands.ravel()
                    ),
                }
            )

    schema = f"{KEY_DDL}, digest binary, size bigint, bands array<bigint>"
    return rows.select(*KEY, "text").mapInArrow(minhash_batches, schema)


def _ngram_sets(texts: DataFrame, n: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            offsets, hashes = ngram_hashes(chunk["text"], n)
            ngrams = to_list_array(offsets, hashes.view(np.int64))
            yield pa.record_batch({"node": chunk["node"], "grams": ngrams})

    ngram_lists = texts.mapInArrow(hash_batches, "node bigint, grams array<bigint>")
    return ngram_lists.withColumn("grams", array_distinct("grams"))


def _build_nodes(signatures: DataFrame) -> DataFrame:
    first_doc = F.min(struct(*KEY, "size", "bands")).alias("first")
    distinct_texts = signatures.groupBy("digest").agg(
        first_doc, count("*").alias("copies")
    )
    node_id = monotonically_increasing_id()
    return distinct_texts.select(node_id.alias("node"), "digest", "copies", "first.*")


def _explode_bands(nodes: DataFrame) -> DataFrame:
    """Return one row per node and band, with its LSH `bucket`."""
    weight = least(greatest("size", lit(_LEAST_WEIGHT)), lit(BLOCK_NGRAMS)).alias(
        "weight"
    )
    entries = nodes.select("node", weight, posexplode("bands").alias("band", "bucket"))
    return entries.withColumn("in_family", lit(False))


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each remaining bucket's `leader` and `load` to its entries."""
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.sum("weight").alias("load"),
        count("*").alias("n"),
    )
    return lookup_join(
        entries, buckets.filter("n > 1").drop("n"), ["bucket"], spread_by="node"
    )


def _split_buckets_by_family(hot_entries: DataFrame, families: DataFrame) -> DataFrame:
    """Split each bucket in `hot_entries` into one bucket per family."""
    updates = {"bucket": xxhash64("bucket", "family"), "in_family": lit(True)}
    split = (
        hot_entries.join(families, "node")
        .withColumns(updates)
        .drop("leader", "load", "family")
    )
    return _filter_shared_buckets(checkpointed(split))


def _get_group_members(entries: DataFrame) -> DataFrame:
    """Return each group's nodes, with the bands in which they hash to one of its buckets.

    `in_family` flags nodes known to belong to the leader's family.
    """
    return entries.groupBy("leader", "node", "weight").agg(
        collect_list("band").alias("own_bands"), F.max("in_family").alias("in_family")
    )


def _tiles(members: DataFrame, settled: Column) -> DataFrame:
    """Assign each member a `block` and the blocks to compare it with (`partners`).

    Members for which `settled` is true are not compared with each other.
    """
    members = members.withColumn("settled", settled)
    block_counts = members.groupBy("leader").agg(
        _n_blocks(~col("settled")).alias("n_open"),
        _n_blocks(col("settled")).alias("n_settled"),
    )
    joined = lookup_join(
        members, block_counts.filter("n_open > 0"), ["leader"], spread_by="node"
    )
    return joined.selectExpr(
        "leader",
        "node",
        "own_bands",
        "root",
        "if(settled, n_open + pmod(hash(node), n_settled), pmod(hash(node), n_open)) AS block",
        "sequence(0L, if(settled, n_open, n_open + n_settled) - 1) AS partners",
    )


def _tiles_with_leader(members: DataFrame) -> DataFrame:
    """Build single-block tiles for large groups, replicating the group's leader to every block."""
    block_counts = (
        members.groupBy("leader").agg(_n_blocks(lit(True)).alias("n")).filter("n > 1")
    )
    block_expr = (
        "explode(if(node = leader, sequence(0L, n - 1), array(pmod(hash(node), n))))"
    )
    joined = lookup_join(members, block_counts, ["leader"], spread_by="node")
    with_blocks = joined.selectExpr(
        "leader", "node", "own_bands", f"{block_expr} AS block"
    )
    return with_blocks.withColumn("partners", array("block"))


def _n_blocks(counted: Column) -> Column:
    return ceil(F.sum(when(counted, col("weight")).otherwise(0)) / BLOCK_NGRAMS)


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    members = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    src, dst = _find_similar_pairs(members, similarity)

    bands = members["bands"].flatten().to_numpy().reshape(len(nodes), -1)
    first_band = np.full(len(src), -1)
    for band in reversed(range(bands.shape[1])):
        first_band[bands[src, band] == bands[dst, band]] = band
    owns_band = np.zeros(bands.shape, bool)
    own_bands = members["own_bands"]
    owns_band[segment_ids(list_lengths(own_bands)), own_bands.flatten().to_numpy()] = (
        True
    )
    is_candidate = first_band >= 0
    clique = members["clique"].to_numpy()
    should_count = (
        is_candidate & owns_band[src, first_band] & (clique[src] != clique[dst])
    )

    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, src[should_count], copies[dst[should_count]])
    np.add.at(links, dst[should_count], copies[src[should_count]])
    roots = _component_roots(len(nodes), src[is_candidate], dst[is_candidate])
    result = {
        "leader": members["leader"],
        "node": nodes,
        "root": nodes[roots],
        "links": links,
    }
    return pa.table(result).filter(np.bincount(roots)[roots] > 1)


def _find_similar_pairs(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that meet the threshold, across two blocks or within a single one."""
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    jaccard = jaccard_matrix(*ngram_hashes(tile["text"], similarity.n), left, right)
    is_similar = jaccard >= similarity.threshold
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if block[0] == partner[0] else is_similar
    )
    return left[src], right[dst]


def _component_roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    roots = np.arange(size)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[one] != roots[other]
        one = roots[one[unmerged]]
        other = roots[other[unmerged]]
    return roots
