"""Group occurrences by phrase hash when there are nearly as many occurrences as words.

One Spark row per occurrence would be larger than the corpus, so occurrences are shuffled as
compressed NumPy records, one payload per chunk and bucket. Before each shuffle, an *occurrence
filter* acts as a map-side combiner: it resolves what it can locally and forwards one unresolved
occurrence per key. A phrase found in a third of all documents therefore reaches its bucket only
once per chunk, while resolved occurrences are partitioned by document.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from hailstat.llm.arrays import chunk_slices, run_start_mask, mix64, chunk_text_batches
from hailstat.llm.corpus import KEY, KEY_DDL
from hailstat.session import get_shuffle_partitions

# (`key`, `bucket`) identifies a phrase. Once an occurrence is resolved (`settled`), its `mark` is
# emitted for its document.
OCCURRENCE = np.dtype(
    [
        ("key", "<u8"),
        ("bucket", "<i4"),
        ("settled", "?"),
        ("doc", "<i8"),
        ("tag", "<i4"),
        ("mark", "<i8"),
    ]
)
# Maximum payloads per chunk. Larger bucket counts require additional shuffle stages.
FAN_OUT = 4096
_PARCEL_DDL = "address int, size bigint, records binary"

# Takes unresolved occurrences sorted by phrase and a mask marking the first of each phrase. Returns
# the resolved occurrences and one occurrence per phrase to forward.
OccurrenceFilter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def resolve_occurrences(
    texts: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    filter_fn: OccurrenceFilter,
    n_buckets: int,
) -> DataFrame:
    """Extract and filter the occurrences in `texts`; return `KEY` and the resolved `marks`.

    What a task resolves depends on which rows share a chunk. `texts` must therefore be sorted
    within partitions so that a retried task emits the same payloads.
    """
    stride = 1
    while stride * FAN_OUT < n_buckets:
        stride *= FAN_OUT

    def build_payloads(df: DataFrame, read_fn: Callable, stride: int) -> DataFrame:
        def filter_and_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in read_fn(batches):
                yield _pack_buckets(
                    _filter_occurrences(records, filter_fn, n_buckets), stride
                )

        return df.mapInArrow(filter_and_pack, _PARCEL_DDL)

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        records = _filter_occurrences(_unpack_buckets(bucket), filter_fn, n_buckets)
        return pa.table(
            {name: records[name][records["settled"]] for name in (*KEY, "mark")}
        )

    payloads = build_payloads(
        texts, lambda batches: map(extract_fn, chunk_text_batches(batches)), stride
    )
    while stride > 1:
        n_salts = max(
            1, get_shuffle_partitions(texts.sparkSession) * stride // n_buckets
        )
        shuffled = payloads.repartition(
            "address", pmod(F.hash("records"), lit(n_salts))
        )
        stride //= FAN_OUT
        payloads = build_payloads(
            shuffled.sortWithinPartitions("address", "records"), _unpack_batches, stride
        )
    marks = payloads.groupBy("address").applyInArrow(
        resolve_bucket, f"{KEY_DDL}, mark bigint"
    )
    return marks.groupBy(*KEY).agg(collect_set("mark").alias("marks"))


def _filter_occurrences(
    records: np.ndarray, filter_fn: OccurrenceFilter, n_buckets: int
) -> np.ndarray:
    pending = records.compress(~records["settled"])
    pending = pending.take(np.argsort(_phrase_sort_key(pending)))
    resolved, unresolved = filter_fn(
        pending, run_start_mask(pending["key"], pending["bucket"])
    )
    resolved["settled"], resolved["key"] = True, 0
    resolved["bucket"] = (
        mix64((resolved["doc"] + resolved["tag"]).view(np.uint64)) % n_buckets
    )
    return _concat_records([records.compress(records["settled"]), resolved, unresolved])


def _phrase_sort_key(records: np.ndarray) -> np.ndarray:
    return records["key"] ^ (records["bucket"].astype(np.uint64) << 32)


def _pack_buckets(records: np.ndarray, stride: int) -> pa.RecordBatch:
    """Pack one payload per `stride` buckets, sorting records by document for better compression."""
    addresses = records["bucket"] // stride
    order = np.argsort(
        (addresses.astype(np.int64) << 32) | (records["doc"] & 0xFFFFFFFF)
    )
    starts = np.flatnonzero(run_start_mask(addresses[order]))
    parts = np.split(records.take(order), starts)[1:]
    return pa.record_batch(
        {
            "address": pa.array(addresses[order][starts], pa.int32()),
            "size": pa.array(map(len, parts), pa.int64()),
            "records": pa.array(map(_compress_records, parts), pa.binary()),
        }
    )


def _compress_records(records: np.ndarray) -> bytes:
    """Transpose records into byte planes, many of which are constant, and compress with zstd."""
    planes = records.view(np.uint8).reshape(-1, OCCURRENCE.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_records(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed, size * OCCURRENCE.itemsize, "zstd"), np.uint8
    )
    return planes.reshape(-1, size).T.flatten().view(OCCURRENCE)


def _unpack_buckets(payloads: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _concat_records(
        map(
            _decompress_records,
            payloads["records"].to_pylist(),
            payloads["size"].to_pylist(),
        )
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from (
            _unpack_buckets(batch[part]) for part in chunk_slices(batch["records"])
        )


def _concat_records(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate records as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(OCCURRENCE)
