"""A bag-of-subwords toxicity classifier (Joulin et al. and Bojanowski et al., 2016).

A word embedding is the sum of its character n-gram embeddings, a text embedding is the mean of its
word embeddings, and a linear softmax layer produces the score. Both layers are trained jointly.
An unseen misspelling still shares many n-grams with the intended word, especially short ones, so
training favours short n-grams when they are as informative as long ones.

Only the most discriminative n-grams get an embedding; all others map to the zero vector. This
keeps the model small and bounded in size, and prevents overfitting. N-gram counting and feature
extraction run in Spark, so no text leaves the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, log, xxhash64

from hailstat.functions.numbers import coalesce_zero
from hailstat.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    chunk_slices,
    from_binary_array,
    run_start_mask,
)
from hailstat.llm.corpus import KEY, add_doc_keys, limit_arrow_batches, restore_columns
from hailstat.llm.minhash import ngram_hashes
from hailstat.llm.subwords import NGRAM_LENGTHS, Subwords, ngram_lengths
from hailstat.operators.ordered import get_first_per_key
from hailstat.session import checkpointed

# Text expands to about three n-grams per byte, so use smaller chunks than elsewhere.
_CHUNK_BYTES = 1 << 20
# Require an n-gram to appear in several toxic texts and cap its count per text, so that no single
# text can make it look informative.
_MIN_TOXIC_TEXTS, _MAX_COUNT = 3, 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_rows` caps the labelled sample, with half for each class.

    An n-gram is informative if it is at least `min_ratio` times as frequent in toxic texts as in
    clean ones, with a G statistic of at least `min_evidence`. The top `max_ngrams` by G statistic
    get an embedding.
    """

    max_rows: int = 6000
    max_ngrams: int = 1024
    min_ratio: float = 5.0
    min_evidence: float = 15.0
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.03
    weight_decay: float = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, their embeddings, and the softmax layer over (clean, toxic)."""

    ngrams: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        pooled = np.concatenate(
            [x @ self.vectors for x in _featurize_texts(texts, self.ngrams)]
        )
        return _softmax(pooled.astype(float) @ self.weights + self.bias)[:, 1]


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a sample of `docs`, joined on `doc_id` to `labels` with `toxic` of 0 or 1.

    Documents are sampled by hash, most near-duplicates are dropped, and classes are reweighted to
    their true proportions. Null ids and labels are ignored, duplicate rows count once, and a
    document with conflicting labels is treated as toxic. If either class has no examples, the model
    predicts the smoothed class prior for every text, which is near 0 if both are empty.
    """
    limit_arrow_batches(docs.sparkSession)
    examples = add_doc_keys(docs.select("doc_id", "text"))
    doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int")).alias("label"))
    labelled = checkpointed(
        examples.join(doc_labels, "doc_id").select(*KEY, "label").distinct()
    )
    class_counts = np.array(
        labelled.agg(*(count_if(col("label") == y) for y in (0, 1))).first()
    )

    clean, toxic = (
        labelled.filter(f"label = {label}")
        .orderBy(xxhash64(*KEY))
        .limit(config.max_rows // 2)
        for label in (0, 1)
    )
    sample = checkpointed(
        _drop_near_duplicates(examples.join(broadcast(clean.union(toxic)), KEY))
    )
    ngrams = _select_informative_ngrams(sample, config)
    features, sample_labels = _collect_training_data(sample, ngrams)
    # The chance of a typo in an n-gram is proportional to its length. Scaling features by inverse
    # length makes weight decay penalize longer n-grams more.
    scale = (NGRAM_LENGTHS.start / ngram_lengths(ngrams)).astype(np.float32)
    vectors, weights, bias = _fit(features * scale, sample_labels, class_counts, config)
    return ToxicityModel(ngrams, vectors * scale[:, None], weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` in [0, 1] for each full text, and a `toxic` flag for `score >= threshold`.

    Scores depend only on the text, so duplicate rows score the same and ids may be null. Null and
    empty texts score like a text with no informative n-grams. Empty input produces empty output.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    limit_arrow_batches(docs.sparkSession)
    scored = add_doc_keys(docs).withColumn("score", score_texts("text"))
    return restore_columns(
        scored, docs, score=col("score"), toxic=col("score") >= threshold
    )


def _featurize_texts(texts: pa.Array, ngrams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        Subwords(texts[chunk]).bags(ngrams)
        for chunk in chunk_slices(texts, _CHUNK_BYTES)
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate examples by label and by their minimum and maximum shingle hashes.

    Otherwise a toxic text with many near-duplicates would make all of its words look informative.
    """

    @arrow_udf("extremes bigint, size bigint")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        fingerprints, sizes = [], []
        for offsets, hashes in (
            ngram_hashes(texts[chunk], 5) for chunk in chunk_slices(texts)
        ):
            mins, maxes = (
                op.reduceat(hashes, offsets[:-1]) for op in (np.minimum, np.maximum)
            )
            fingerprints.append((mins ^ maxes).view(np.int64))
            sizes.append(np.diff(offsets))
        fields = [np.concatenate(fingerprints), np.concatenate(sizes)]
        return pa.StructArray.from_arrays(fields, ["extremes", "size"])

    sketched = sample.select(
        *KEY, "text", "label", compute_sketch("text").alias("sketch")
    )
    return get_first_per_key(
        sketched.select(*KEY, "text", "label", "sketch.*"), ["extremes", "label"], KEY
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's clean count, toxic count and toxic document frequency, per chunk."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES // 2):
            ngrams, text_idx, counts = Subwords(batch["text"][chunk]).counts()
            labels = batch["label"][chunk].to_numpy()[text_idx]
            capped = np.minimum(counts, _MAX_COUNT)
            offsets = np.append(np.flatnonzero(run_start_mask(ngrams)), len(ngrams))
            columns = {
                "clean": capped * (1 - labels),
                "toxic": capped * labels,
                "toxic_texts": labels,
            }
            sums = {
                name: np.diff(lengths_to_offsets(values)[offsets])
                for name, values in columns.items()
            }
            yield pa.record_batch({"ngram": ngrams[offsets[:-1]], **sums})


def _select_informative_ngrams(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the sorted hashes of the n-grams selected as model features."""
    sizes = {0: 1, 1: 1} | dict(sample.groupBy("label").sum("size").collect())
    shares = {
        "clean": sizes[0] / sum(sizes.values()),
        "toxic": sizes[1] / sum(sizes.values()),
    }
    counts = (
        sample.select("text", "label")
        .mapInArrow(
            _count_ngrams,
            "ngram bigint, clean bigint, toxic bigint, toxic_texts bigint",
        )
        .groupBy("ngram")
        .agg(*(F.sum(name).alias(name) for name in (*shares, "toxic_texts")))
    )
    rates = {name: col(name) / share for name, share in shares.items()}
    n_total = col("clean") + col("toxic")
    g_stat = 2 * sum(
        coalesce_zero(col(name) * log(rates[name] / n_total)) for name in shares
    )
    informative = counts.filter(
        (col("toxic_texts") >= _MIN_TOXIC_TEXTS)
        & (rates["toxic"] >= config.min_ratio * rates["clean"])
        & (g_stat >= config.min_evidence)
    )
    top_ngrams = informative.orderBy(g_stat.desc(), "ngram").limit(config.max_ngrams)
    return np.array(sorted(row.ngram for row in top_ngrams.collect()), np.int64)


def _collect_training_data(
    sample: DataFrame, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features (at most `max_rows * max_ngrams` floats) and labels to the driver."""

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        features = np.concatenate(list(_featurize_texts(texts, ngrams)))
        return to_binary_array(
            np.arange(len(texts) + 1) * len(ngrams), features.ravel()
        ).cast(pa.binary())

    table = sample.select(*KEY, "label", featurize("text").alias("bag")).toArrow()
    table = table.sort_by([(name, "ascending") for name in KEY])
    _, values = from_binary_array(table["bag"].combine_chunks(), np.float32)
    return values.reshape(len(table), len(ngrams)), table["label"].to_numpy()


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    class_counts: np.ndarray,
    config: TrainingConfig,
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias by minimising cross-entropy with full-batch Adam."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (features.shape[1], config.dimensions)).astype(
        np.float32
    )
    weights = rng.normal(0, 0.1, (config.dimensions, 2)).astype(np.float32)
    bias = np.log(class_counts + [1, 0.01]).astype(np.float32)
    if not class_counts.all():
        return [vectors, weights, bias]

    # Normalize features by the median nonzero n-gram frequency during training.
    scale = np.median(features[features > 0]) if features.any() else np.float32(1)
    targets = np.eye(2, dtype=np.float32)[labels]
    sample_weights = (class_counts / class_counts.sum() / np.bincount(labels)).astype(
        np.float32
    )[labels, None]
    parameters = [vectors, weights, bias]
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, config.steps + 1):
        pooled = features @ vectors / scale
        error = (_softmax(pooled @ weights + bias) - targets) * sample_weights
        gradients = [
            features.T @ (error @ weights.T) / scale + config.weight_decay * vectors,
            pooled.T @ error + config.weight_decay * weights,
            error.sum(axis=0),
        ]
        step_size = config.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return [vectors / scale, weights, bias]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
