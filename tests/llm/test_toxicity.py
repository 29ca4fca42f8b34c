"""Test the toxicity classifier on held-out texts. The insults and misspellings are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hailstat.llm.toxicity import TrainingConfig, score_toxicity, train
from hailstat.session import create_literal_df
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    collect_and_check_passthrough,
    generate_unique_text,
    with_conflicting_columns,
)

INSULTS = ["grumblewort", "snarkface", "dunderfool"]
MISSPELT = ["grumblewortt", "SNARKFAC3", "dundderfool", "grumblwort"]


def text(seed: int, insults: list[str] | None) -> str:
    sampled_insults = random.Random(seed).choices(insults, k=3) if insults else []
    return " ".join([generate_unique_text(seed, 80), *sampled_insults])


def labels(spark, rows):
    return create_literal_df(spark, {"doc_id": "bigint", "toxic": "int"}, rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text(n, INSULTS if n % 8 == 0 else None)) for n in range(400)]
    label_rows = [(n, int(n % 8 == 0)) for n in range(400)]
    near_duplicates = [(1000 + n, f"{text(-1, INSULTS)} copy{n}") for n in range(200)]
    label_rows += [(doc_id, 1) for doc_id, _ in near_duplicates]
    label_rows += [
        (0, 0),
        (8, 1),
        (None, 1),
        (900, 0),
        (901, None),
        (905, 0),
        (906, 0),
        (5000, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + near_duplicates + make_edge_case_documents())
    )
    return train(docs, labels(spark, label_rows), TrainingConfig(max_rows=500))


@pytest.mark.parametrize("insults", [None, INSULTS, MISSPELT])
def test_classifies_unseen_texts_and_misspellings(model, insults):
    scores = model.scores(pa.array([text(n, insults) for n in range(2000, 2200)]))
    assert np.mean((scores >= 0.3) == bool(insults)) >= 0.98


def test_does_not_overfit_to_benign_words_in_toxic_near_duplicates(model):
    assert model.scores(pa.array([text(-1, None)]))[0] < 0.3


def test_weights_start_and_end_of_long_text_equally(model):
    clean_text = generate_unique_text("long", 300_000)
    insults = " ".join(INSULTS * 4000)
    prefix_score, suffix_score = model.scores(
        pa.array([f"{insults} {clean_text}", f"{clean_text} {insults}"])
    )
    assert prefix_score == pytest.approx(suffix_score) and suffix_score > 0.5


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*make_edge_case_documents(), (1, text(7000, INSULTS))]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    scored_rows = collect_and_check_passthrough(score_toxicity(docs, model))
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        expected = model.scores(pa.array([row["text"] or ""]))[0]
        assert row["score"] == pytest.approx(expected, abs=1e-5) and 0 <= expected <= 1
        assert row["toxic"] == (row["doc_id"] == 1)


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    docs = documents(spark, [(1, "snarkface"), (2, None)])
    scored_df = score_toxicity(docs, train(docs, labels(spark, marks)))
    assert [row.toxic for row in scored_df.collect()] == [False, False]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert score_toxicity(docs, train(docs, labels(spark, [(1, 1)]))).collect() == []
