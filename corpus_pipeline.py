"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the dataset directory. All but the last
preserve their input columns, regardless of column names. Empty input produces empty output; see the
operators for how null ids, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from hailstat.llm.corpus import add_doc_keys, read_corpus, restore_columns
from hailstat.llm.decontamination import find_contamination
from hailstat.llm.jaccard_join import drop_near_duplicates
from hailstat.llm.line_dedup import drop_repeated_lines
from hailstat.llm.packing import tokenize_into_pieces, pack_pieces
from hailstat.llm.queries import held_out
from hailstat.llm.toxicity import score_toxicity, train
from hailstat.session import get_scratch_dir


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels outside the 25% holdout.

    Null and empty texts are treated as non-toxic. With no toxic examples, all documents are kept.
    """
    model = train(docs, read_corpus(spark, sf_dir, "labels").filter(~held_out()))
    return restore_columns(
        score_toxicity(add_doc_keys(docs), model).filter("NOT toxic"), docs
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in at least ten documents, and update `n_chars`.

    The first occurrence is kept so that heavily duplicated text isn't lost entirely. No rows are
    dropped, and rows with no removed lines, such as those with null text, are unchanged.
    """
    cleaned = drop_repeated_lines(add_doc_keys(docs), keep_first=True)
    text = when(col("n_dropped") > 0, col("clean_text")).otherwise(col("text"))
    n_chars = coalesce(length("text"), "n_chars")
    return restore_columns(cleaned, docs, text=text).withColumn("n_chars", n_chars)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster; texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since answers often appear near questions.

    Null and empty texts have no overlap and are kept.
    """
    flagged = find_contamination(
        add_doc_keys(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return restore_columns(flagged.filter("NOT contaminated"), docs)


def as_packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids, sequence and offset; null text is treated as empty."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", as_packed_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the dataset's documents and return the final stage's output.

    Each result is written as Parquet under the stage's name and read back by the next stage. Output
    goes to `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    base_dir = out_dir or get_scratch_dir(spark)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
