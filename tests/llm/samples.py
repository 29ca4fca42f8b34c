"""Synthetic test documents, including edge cases."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailstat.llm.corpus import MAX_DOC_ID
from hailstat.session import create_literal_df

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "doc tag row node digest lines dropped marks cut found more first salt rank _salt _other_doc "
    "column_0 column_3 a.b"
).split()
_LETTERS = "abcdefghijklmnopqrstuvwxyzéß"


def generate_unique_text(seed: object, n_words: int) -> str:
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_LETTERS, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def generate_repetitive_text(
    seed: object, n_words: int, words: Sequence[str] = ("a", "b", "é😀")
) -> str:
    """Generate text from a vocabulary small enough that phrases repeat by chance."""
    rng = random.Random(str(seed))
    separators = [" "] * 6 + ["\n", "\t", "  ", "\r\n", "\x0b", "\x0c"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(n_words))


def make_edge_case_documents() -> list[Document]:
    """Return rows with nulls, empty and very long texts, ties, duplicates and unusual characters."""
    passage = generate_unique_text("passage", 60)
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "one"),
        (904, f"İ 😀 x é \x00 ΑΣ <|endoftext|> it's\n{passage}"),
        (905, f"{generate_unique_text('long', 30_000)}\n{passage}"),
        (906, passage),
        (906, passage),
        (
            907,
            f"{generate_unique_text('tie', 20)}\n{generate_unique_text('one of two', 20)}",
        ),
        (
            907,
            f"{generate_unique_text('tie', 20)}\n{generate_unique_text('other of two', 20)}",
        ),
        (None, f"{generate_unique_text('no id', 15)} {passage}"),
        (None, None),
        (-5, "x " * 300),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns from the rows."""
    df = create_literal_df(spark, {"doc_id": "bigint", "text": "string"}, rows)
    return df.repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, each populated with its own name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Assert that the `CONFLICTING_COLUMNS` are unchanged and return the rows without them."""
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def rank(doc_id: int | None) -> int:
    """Return the sort key for a document ID, ordering nulls last."""
    return MAX_DOC_ID if doc_id is None else doc_id


def without(text: str | None, spans: Sequence[dict]) -> str | None:
    """Return the text with the given spans removed."""
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text
