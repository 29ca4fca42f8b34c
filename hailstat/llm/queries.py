"""Predefined queries that each apply one operator to a full table in a dataset directory.

When an operator outputs text or token IDs, its query returns digests instead, so two runs can be
compared without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from hailstat.llm.chat import render_perspectives
from hailstat.llm.corpus import read_corpus
from hailstat.llm.decontamination import find_contamination
from hailstat.llm.jaccard_join import jaccard_join
from hailstat.llm.line_dedup import drop_repeated_lines
from hailstat.llm.packing import tokenize_into_pieces, pack_pieces
from hailstat.llm.secret_scan import scan_secrets
from hailstat.llm.substring_dedup import remove_repeated_passages
from hailstat.llm.toxicity import score_toxicity, train


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token ID checksum, sequence ID and offset."""
    pieces = tokenize_into_pieces(_texts(spark, data_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and number of linked documents."""
    return jaccard_join(_texts(spark, data_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, with a count and digest of matched items."""
    matches = find_contamination(
        _texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant."""
    return render_perspectives(read_corpus(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = _texts(spark, data_dir)
    model = train(docs, read_corpus(spark, data_dir, "labels").filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret.kind == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda secret: secret.kind != "random")
    return scan_secrets(_texts(spark, data_dir), whole_assignments=True).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    clean_text = coalesce("clean_text", lit(""))
    normalized_text = trim(regexp_replace(clean_text, r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a digest of its clean text."""
    return drop_repeated_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("clean_text", 256).alias("kept_sha256")
    )


def held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
