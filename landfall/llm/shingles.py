"""TF-IDF vectors of word shingles, using exact corpus-wide document frequencies.

A corpus has about as many shingles as words, and most occur once, so one row per shingle would
shuffle several times the corpus size. They are shuffled as packed arrays instead, in three stages:

1. Each batch of documents pre-aggregates its shingles and emits one message of partial counts per
   hash range. Even a very common shingle produces only one entry per batch.
2. Each range sums its partial counts and responds to each batch with the document frequencies of
   its shared shingles, those that occur in more than one document.
3. Each batch combines the responses with its postings, which map shingles to documents.

A shingle unique to one document cannot be part of any intersection. A vector therefore stores only
the total weight of its unique shingles, which leaves similarities unchanged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.arrays import (
    to_binary_array,
    run_start_mask,
    from_binary_array,
    pack_columns,
    concat_ranges,
    releasing_memory,
    run_starts,
    mix64,
    slice_text_batches,
    unpack_columns,
)
from landfall.llm.words import RollingHasher, tokenize_normalized

# Weights are fixed-point multiples of 1 / WEIGHT_UNIT, so their sums are order-independent.
WEIGHT_UNIT = 1 << 16
# Bytes of corpus text per hash range, roughly a million shingles.
RANGE_BYTES = 8 << 20

# Batch contents depend on row order. If a retried task receives its rows in a different order,
# these settings make Spark detect it and rerun the stages that consumed the original batches.
RETRY_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

# A partial-count message has the `hashes` and `counts` of a batch's distinct shingles, starting at
# index `first`. A response has them for the indices in `places`. A postings message has `holders`
# and `digests`.
_MESSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["address", "batch", "first"], pa.int64()),
        **dict.fromkeys(["hashes", "counts", "places", "holders"], pa.binary()),
        "digests": pa.list_(pa.binary()),
    }
)
# `address` is derived from the high bits of a message's hashes, so only the low bytes are shuffled.
_SENT_BYTES = 6

_VECTOR_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "features": pa.binary(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "weight": pa.int64(),
        "rarity": pa.float64(),
    }
)


def build_shingle_vectors(
    texts: DataFrame,
    num_docs: int,
    text_bytes: int,
    shingle_words: int,
    min_shared_ratio: float,
) -> DataFrame:
    """Vectorize the texts (digest, text) that share at least `min_shared_ratio` of their weight.

    `num_docs` and `text_bytes` are the number of texts and their total size. A text with at least
    one but fewer than `shingle_words` words is a single shingle. The output has `digest` and:

    * `features`: the packed hashes and weights of the shared shingles, and `size`, their count;
    * `shared`: their total weight, and `weight`, the total over all shingles;
    * `rarity`: the mean IDF, which is lowest for the most representative of a set of near duplicates.
    """
    count_shingles = partial(
        _count_in_batches, shingle_words, text_bytes // RANGE_BYTES + 1
    )

    def build_vectors(messages: pa.Table) -> pa.Table:
        return _build_batch_vectors(messages, num_docs, min_shared_ratio)

    return (
        texts.mapInArrow(count_shingles, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("address")
        .applyInArrow(_find_shared_shingles, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("batch")
        .applyInArrow(build_vectors, from_arrow_schema(_VECTOR_SCHEMA))
    )


def inverse_document_frequency(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute the bounded IDF, 1 + log(N / df) / log(N), scaled by WEIGHT_UNIT.

    Before scaling, it ranges from 1 (a shingle in every document) to 2. With the unbounded
    log(N / df), the text common to a large cluster of near duplicates would have negligible weight
    relative to their edits, so recall would drop as the cluster grows.
    """
    normalized_log_freqs = np.log(doc_freqs) / np.log(max(num_docs, 2))
    return np.rint(WEIGHT_UNIT * (2 - normalized_log_freqs)).astype(np.int64)


@releasing_memory
def _count_in_batches(
    shingle_words: int, range_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_idx, batch in enumerate(slice_text_batches(batches)):
        hashes, doc_indices, term_freqs = _build_postings(batch["text"], shingle_words)
        if not len(hashes):
            continue
        is_run_start = run_start_mask(hashes)
        distinct = hashes[is_run_start]
        counts = np.diff(np.flatnonzero(is_run_start), append=len(hashes))
        range_ids = (distinct >> np.uint64(32)) * np.uint64(range_count) >> np.uint64(
            32
        )
        range_starts = run_starts(range_ids)
        bounds = np.append(range_starts, len(distinct))
        low_bytes = (
            distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES]
        )

        batch_id = TaskContext.get().partitionId() << 32 | batch_idx
        yield _build_messages(
            address=range_ids[range_starts],
            batch=np.full(len(range_starts), batch_id),
            first=range_starts,
            hashes=to_binary_array(low_bytes, bounds),
            counts=to_binary_array(counts.astype("<i4"), bounds),
        )
        # Postings get a unique negative shuffle key, so they pass through stage 2 unchanged.
        yield _build_messages(
            address=[-1 - batch_id],
            batch=[batch_id],
            holders=[pack_columns(is_run_start, doc_indices, term_freqs)],
            digests=[batch["digest"].to_pylist()],
        )


def _build_messages(**columns) -> pa.RecordBatch:
    """Build a batch of messages from the given columns, filling the others with nulls."""
    nulls = pa.nulls(len(columns["batch"]))
    arrays = [
        pa.array(columns.get(field.name, nulls)).cast(field.type)
        for field in _MESSAGE_SCHEMA
    ]
    return pa.record_batch(arrays, _MESSAGE_SCHEMA)


def _build_postings(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of shingle hash, document index and term frequency, sorted by hash."""
    words = tokenize_normalized(texts)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    hashes = RollingHasher(words.hashes())(
        concat_ranges(words.bounds[:-1], counts), lengths[doc_indices]
    )
    order = hashes.argsort(kind="stable")
    hashes = hashes[order]
    doc_indices = doc_indices[order]
    starts = run_starts(hashes, doc_indices)
    return hashes[starts], doc_indices[starts], np.diff(starts, append=len(hashes))


def _find_shared_shingles(messages: pa.Table) -> pa.Table:
    """Return the index, hash and document frequency of each batch's shared shingles in one range."""
    if messages["address"][0].as_py() < 0:
        return messages
    low_bytes, bounds = from_binary_array(messages["hashes"], (np.uint8, _SENT_BYTES))
    hashes = np.pad(low_bytes, [(0, 0), (0, 8 - _SENT_BYTES)]).view("<u8")[:, 0]
    counts, _ = from_binary_array(messages["counts"], "<i4")
    _, shingle_indices = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(shingle_indices, counts).astype("<i8")[shingle_indices]

    shared = np.flatnonzero(doc_freqs > 1)
    positions = concat_ranges(messages["first"].to_numpy(), np.diff(bounds))[
        shared
    ].astype("<i4")
    # Mix the range id into the truncated hashes to distinguish shingles from different ranges.
    hashes = hashes[shared] ^ mix64(
        messages["address"][:1].to_numpy().astype(np.uint64)
    )
    bounds = shared.searchsorted(bounds)
    responses = _build_messages(
        batch=messages["batch"].to_numpy(),
        places=to_binary_array(positions, bounds),
        hashes=to_binary_array(hashes, bounds),
        counts=to_binary_array(doc_freqs[shared], bounds),
    )
    return pa.table(responses.filter(np.diff(bounds) > 0))


def _build_batch_vectors(
    messages: pa.Table, num_docs: int, min_shared_ratio: float
) -> pa.Table:
    [postings_message] = messages.filter(messages["holders"].is_valid()).to_pylist()
    is_run_start, doc_indices, term_freqs = unpack_columns(postings_message["holders"])
    shingle_indices = np.cumsum(is_run_start) - 1
    hashes, doc_freqs = np.ones((2, shingle_indices[-1] + 1), np.int64)
    positions, _ = from_binary_array(messages["places"], "<i4")
    hashes[positions], _ = from_binary_array(messages["hashes"], "<i8")
    doc_freqs[positions], _ = from_binary_array(messages["counts"], "<i8")

    weights = (
        term_freqs * inverse_document_frequency(doc_freqs, num_docs)[shingle_indices]
    )
    doc_weights = np.bincount(doc_indices, weights)
    doc_lengths = np.bincount(doc_indices, term_freqs)
    shared = np.flatnonzero(doc_freqs[shingle_indices] > 1)
    shared = shared[doc_indices[shared].argsort(kind="stable")]

    vectors = {}
    for postings in np.split(shared, run_starts(doc_indices[shared]))[1:]:
        doc_idx = doc_indices[postings[0]]
        digest = postings_message["digests"][doc_idx]
        shared_weight = weights[postings].sum()
        if (
            digest not in vectors
            and shared_weight / doc_weights[doc_idx] >= min_shared_ratio
        ):
            vectors[digest] = {
                "digest": digest,
                "features": pack_columns(
                    hashes[shingle_indices[postings]], weights[postings]
                ),
                "size": len(postings),
                "shared": shared_weight,
                "weight": int(doc_weights[doc_idx]),
                "rarity": doc_weights[doc_idx] / doc_lengths[doc_idx] / WEIGHT_UNIT,
            }
    return pa.Table.from_pylist(list(vectors.values()), _VECTOR_SCHEMA)
