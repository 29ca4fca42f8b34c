"""Chat training examples rendered from each participant's perspective.

A conversation with n speakers yields n examples. In each, one speaker is the assistant and the only
one included in the loss, while the others are rendered as named users:

    <|im_start|>user name=ana
    Who drives?<|im_end|>
    <|im_start|>assistant
    I do.<|im_end|>
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cache
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hailstat.llm.arrays import run_start_mask
from hailstat.llm.corpus import limit_arrow_batches
from hailstat.llm.tokens import vocabulary_path
from hailstat.operators.ordered import with_ordered_window, running_sum
from hailstat.operators.skew import lookup_join, salted_join
from hailstat.session import checkpointed

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fixed overhead per turn, so that empty turns also count toward the part size.
_TURN_BYTES = 32
_BYTES_PER_BATCH = 1 << 20
_VIEW_KEY = ["conv_id", "perspective", "part"]
_RENDERED_SCHEMA = pa.schema(
    {
        "n_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    ranks_path: str | None = None,
    part_bytes: int = 256 << 10,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    `turns` needs `conv_id`, `turn`, `text` and the column named by `speaker_col`; others are
    ignored. Returns `conv_id`, `perspective`, `part`, `n_turns`, `text`, `token_ids` and the
    training targets (the assistant's messages and their end tokens), both as `loss_spans` (code
    points, end exclusive) and as a per-token `loss_mask`. The two special tokens take the next ids
    after the vocabulary.

    A conversation larger than `part_bytes` is split at turn boundaries; concatenating its parts in
    `part` order reproduces it. A single turn is never split, regardless of length.

    The "system" speaker keeps its role and is not a participant, so a system-only conversation
    yields no rows. A null speaker becomes "unknown", null text is empty, a null turn sorts first,
    and all rows with a null `conv_id` form one conversation. Ties are broken by speaker and text,
    and duplicate rows are dropped. Special tokens inside a message have their pipes removed to
    prevent role injection.
    """
    limit_arrow_batches(turns.sparkSession)
    path = ranks_path or vocabulary_path(RANKS_FILE)
    normalized = turns.select(
        "conv_id",
        "turn",
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce("text", lit("")).alias("text"),
    )
    size_flags = normalized.groupBy("conv_id").agg(
        (F.sum(_turn_bytes()) > part_bytes).alias("is_long")
    )
    long_conversations = checkpointed(size_flags.where("is_long"))
    if long_conversations.isEmpty():
        views = _build_unsplit_views(normalized)
    else:
        flagged = lookup_join(
            normalized, long_conversations, ["conv_id"], spread_by="turn", how="left"
        )
        split_views = _build_split_views(flagged.where("is_long"), part_bytes)
        views = _build_unsplit_views(flagged.where("is_long IS NULL")).unionByName(
            split_views
        )
    schema = StructType(
        [*views.select(*_VIEW_KEY).schema, *from_arrow_schema(_RENDERED_SCHEMA)]
    )
    return views.mapInArrow(
        lambda batches: _render_batches(batches, chat_encoding(path)), schema
    )


@cache
def chat_encoding(ranks_path: str) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file and add the start and end special tokens."""
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {START: len(ranks), END: len(ranks) + 1}
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _turn_bytes() -> Column:
    return octet_length("text") + octet_length("speaker") + _TURN_BYTES


def _collect_turns(df: DataFrame) -> DataFrame:
    turns = sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns")
    return df.groupBy("conv_id", "part").agg(turns, F.sum(_turn_bytes()).alias("size"))


def _build_unsplit_views(df: DataFrame) -> DataFrame:
    """Build per-participant views of small conversations with one shuffle and no join."""
    participants = array_remove(array_distinct("turns.speaker"), SYSTEM)
    conversations = _collect_turns(df.withColumn("part", lit(0).cast("bigint")))
    return conversations.withColumn("perspective", explode(participants))


def _build_split_views(df: DataFrame, part_bytes: int) -> DataFrame:
    """Split long conversations by cumulative size; no task holds an entire conversation."""
    df = checkpointed(df.distinct())
    cumulative_bytes = running_sum(_turn_bytes())
    windowed = with_ordered_window(
        df, ["conv_id"], ["turn", "speaker", "text"], through=cumulative_bytes
    )
    part_index = floor((col("through") - _turn_bytes()) / part_bytes)
    parts = checkpointed(_collect_turns(windowed.withColumn("part", part_index)))
    speakers = df.select("conv_id", col("speaker").alias("perspective")).distinct()
    participants = speakers.where(col("perspective") != SYSTEM)
    return salted_join(parts, participants, ["conv_id"], spread_by="part")


def _render_batches(
    batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(np.cumsum(batch["size"].to_numpy()) // _BYTES_PER_BATCH)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            views = batch[start:stop]
            pairs = zip(views["turns"].to_pylist(), views["perspective"].to_pylist())
            rendered = [
                _render_conversation(turns, perspective, encoding)
                for turns, perspective in pairs
            ]
            result_columns = pa.RecordBatch.from_pylist(
                rendered, _RENDERED_SCHEMA
            ).columns
            yield pa.record_batch(
                views.select(_VIEW_KEY).columns + result_columns,
                _VIEW_KEY + _RENDERED_SCHEMA.names,
            )


def _render_conversation(
    turns: Sequence[dict], perspective: str, encoding: tiktoken.Encoding
) -> dict:
    start_id, end_id, newline_id = map(encoding.encode_single_token, (START, END, "\n"))
    messages = []
    loss_spans = []
    token_ids = []
    loss_mask = []
    length = 0
    for turn in turns:
        is_assistant = turn["speaker"] == perspective
        header = f"{_format_role(turn['speaker'], perspective)}\n"
        body = turn["text"].replace(START, "<im_start>").replace(END, "<im_end>")
        messages.append(f"{START}{header}{body}{END}\n")
        length += len(messages[-1])
        if is_assistant:
            loss_spans.append(
                {"start": length - 1 - len(body + END), "end": length - 1}
            )
        header_ids = [start_id, *encoding.encode_ordinary(header)]
        body_ids = [*encoding.encode_ordinary(body), end_id]
        token_ids += [*header_ids, *body_ids, newline_id]
        loss_mask += (
            [False] * len(header_ids) + [is_assistant] * len(body_ids) + [False]
        )
    return dict(
        zip(
            _RENDERED_SCHEMA.names,
            (len(turns), "".join(messages), loss_spans, token_ids, loss_mask),
        )
    )


def _format_role(speaker: str, perspective: str) -> str:
    if speaker == SYSTEM:
        return SYSTEM
    if speaker == perspective:
        return "assistant"
    return "user name=" + re.sub(r"[\s<>%]", lambda match: quote(match[0]), speaker)
