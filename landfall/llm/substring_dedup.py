"""Deduplicate long substrings by hashing normalized lines or paragraphs.

Each unit of text is hashed to a digest of its words. Digests are grouped across the corpus; the
first occurrence of each is kept and all others are removed.

Line hashing misses passages embedded in the middle of a line, so fixed-size sliding windows of
words are deduplicated too. To avoid one row per word, consecutive windows with the same anchor are
shuffled as one unit. A window's anchor is its minimizer, the short n-gram with the smallest hash
(Roberts et al., 2004). Equal windows have equal anchors, so individual windows only need comparing
where different units share an anchor, such as at the ends of a duplicate passage.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    first,
    rank,
    struct,
)

from landfall.llm.arrays import (
    concat_ranges,
    run_starts,
    slice_text_batches,
    utf8_bytes,
)
from landfall.llm.frames import DOCUMENT_KEY, select_keyed_texts, passes
from landfall.llm.spans import remove_spans
from landfall.llm.words import RollingHasher, Words, tokenize_normalized
from landfall.operators.hot_keys import is_hot
from landfall.session import CheckpointFn

_SEPARATORS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n\s*\n")}
_DIGEST_KEYS = ["anchor", "digest"]
_UNIT_SCHEMA = f"doc {DOCUMENT_KEY}, anchor long, digest long, start int, end int"


def remove_repeated_substrings(
    documents: DataFrame, unit: str = "line", min_words: int = 20, embedded: bool = True
) -> DataFrame:
    """Remove duplicate text units within and across documents, keeping the first occurrence.

    A `unit` is a 'line', or a 'paragraph' between blank lines, of at least `min_words` words. Units
    are compared by two 64-bit digests of their words, ignoring case, Unicode form, whitespace and
    punctuation. With `embedded`, every duplicate passage of at least `min_words` words is also
    removed, from its first word to its last, regardless of unit boundaries. Occurrences are ordered
    by doc_id (nulls last), then text hash, then offset.

    All input rows and columns are returned, with `text` deduplicated and the `removed` and
    `removed_chars` columns from `remove_spans` added or replaced. Null and empty texts are left
    unchanged. Rows with the same doc_id and text count as one document and get the same result.
    Texts of any length are processed in full, and an empty input produces an empty output.
    """
    if unit not in _SEPARATORS or min_words < 1:
        raise ValueError(
            f"unit must be one of {[*_SEPARATORS]}, and min_words at least 1"
        )
    texts = select_keyed_texts(documents)
    units = texts.mapInArrow(
        partial(_extract_units, _SEPARATORS[unit], min_words, embedded), _UNIT_SCHEMA
    )
    with passes(documents.sparkSession) as checkpoint:
        matches = _find_matches(units, checkpoint)
        spans = _select_duplicate_spans(matches)
        if embedded:
            candidates = texts.join(
                _find_partial_match_candidates(matches, checkpoint), "doc"
            )
            windows = candidates.mapInArrow(
                partial(_extract_windows, min_words), _UNIT_SCHEMA
            )
            spans = spans.union(
                _select_duplicate_spans(_find_matches(windows, checkpoint))
            )
        return remove_spans(documents, spans)


def _find_matches(input_units: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Return duplicates and partial-match candidates as (doc, start, end, later, earlier_doc_id).

    `later` marks a duplicate, whose first occurrence is in document `earlier_doc_id`. The other
    rows are first occurrences that share their anchor with a different unit.
    """
    with passes(input_units.sparkSession) as temp_checkpoint:
        units = temp_checkpoint(input_units)
        is_hot_key = is_hot(units, "anchor")
        regular_matches = keep(_find_matches_by_sort(units.filter(~is_hot_key)))
        hot_matches = keep(
            _find_matches_by_join(
                temp_checkpoint(units.filter(is_hot_key)), temp_checkpoint
            )
        )
    return regular_matches.unionByName(hot_matches)


def _find_matches_by_sort(units: DataFrame) -> DataFrame:
    """Implement `_find_matches` in a single shuffle, sending all units of an anchor to one task."""
    sort_cols = asc_nulls_last("doc_id"), "text_hash", "start", "length"
    anchor_window = Window.partitionBy("anchor")
    digest_window = Window.partitionBy(*_DIGEST_KEYS).orderBy(*sort_cols)
    has_shared_anchor = count("*").over(anchor_window) > 1
    has_multiple_digests = F.min("digest").over(anchor_window) < F.max("digest").over(
        anchor_window
    )
    # Flatten the columns and store a length instead of an end offset to reduce shuffle size.
    flattened = units.selectExpr(
        *_DIGEST_KEYS, "start", "end - start AS length", "doc.text_hash", "doc.doc_id"
    )
    return (
        flattened.repartition("anchor")
        .sortWithinPartitions(
            *_DIGEST_KEYS, *sort_cols
        )  # Both window specs reuse this sort.
        .withColumns({"recurs": has_shared_anchor, "differs": has_multiple_digests})
        .filter("recurs")
        .withColumn("later", rank().over(digest_window) > 1)
        .withColumn("earlier_doc_id", first("doc_id").over(digest_window))
        .filter("later OR differs")
        .selectExpr(
            "struct(doc_id IS NULL AS unnumbered, doc_id, text_hash) AS doc",
            "start",
            "start + length AS end",
            "later",
            "earlier_doc_id",
        )
    )


def _find_matches_by_join(units: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Implement `_find_matches` with aggregations and joins.

    This shuffles more data, but can spread a hot anchor across tasks.
    """
    position = struct("doc", "start", "end")
    first_occurrences = keep(
        units.groupBy(*_DIGEST_KEYS).agg(F.min(position).alias("earliest"))
    )
    earlier_doc_id = "earliest.doc.doc_id AS earlier_doc_id"
    duplicates = units.join(first_occurrences, _DIGEST_KEYS).filter(
        position > col("earliest")
    )
    candidates = _filter_shared_anchors(first_occurrences, keep)
    return duplicates.selectExpr(
        "doc", "start", "end", "true AS later", earlier_doc_id
    ).union(candidates.selectExpr("earliest.*", "false AS later", earlier_doc_id))


def _filter_shared_anchors(rows: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Return the rows whose anchor appears in more than one row."""
    shared_anchors = keep(
        rows.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return rows.join(shared_anchors, "anchor", "left_semi")


def _select_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Return the spans of units that duplicate an earlier unit."""
    return matches.filter("later").select("doc", "start", "end", "earlier_doc_id")


def _find_partial_match_candidates(matches: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Collect each document's `pieces` (start, end) that may share windows with another unit."""
    candidates = matches.filter("NOT later")
    return keep(
        candidates.groupBy("doc").agg(
            collect_set(struct("start", "end")).alias("pieces")
        )
    )


def _extract_units(
    separator: re.Pattern,
    min_words: int,
    embedded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each unit's document key, digests and character offsets in the original text."""
    for batch in slice_text_batches(batches):
        data, offsets = utf8_bytes(batch["text"])
        words = tokenize_normalized(batch["text"])
        anchor_hasher, digest_hasher = _build_hashers(words)

        starts, lengths, *byte_bounds = _split_units(
            data, offsets, words, separator, min_words
        )
        # Swap the hashers here so a run of windows is never flagged as a duplicate of its own line.
        digests = digest_hasher(starts, lengths), anchor_hasher(starts, lengths)
        yield _build_unit_batch(batch, digests, byte_bounds)
        if embedded:
            starts, lengths, anchors = _anchored_runs(words, anchor_hasher, min_words)
            byte_bounds = words.starts[starts], words.ends[starts + lengths - 1]
            yield _build_unit_batch(
                batch, (anchors, digest_hasher(starts, lengths)), byte_bounds
            )


def _extract_windows(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one unit for each sliding window of `size` words in the texts' `pieces`."""
    for batch in slice_text_batches(
        map(_explode_fragments, slice_text_batches(batches))
    ):
        words = tokenize_normalized(batch["text"])
        starts = _window_starts(words, size)
        digests = [hasher(starts, size) for hasher in _build_hashers(words)]
        byte_bounds = words.starts[starts], words.ends[starts + size - 1]
        yield _build_unit_batch(batch, digests, byte_bounds, batch["start"].to_numpy())


def _explode_fragments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode `pieces` into one (doc, start, text) row per fragment."""
    rows = zip(batch["text"].to_pylist(), batch["pieces"].to_pylist())
    texts = [
        text[span["start"] : span["end"]] for text, spans in rows for span in spans
    ]
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["pieces"].value_lengths().to_numpy()
    )
    starts = batch["pieces"].flatten().field("start")
    return pa.record_batch(
        {"doc": batch["doc"].take(row_indices), "start": starts, "text": texts}
    )


def _build_hashers(words: Words) -> tuple[RollingHasher, RollingHasher]:
    word_hashes = words.hashes()
    return RollingHasher(word_hashes), RollingHasher(word_hashes, variant=1)


def _build_unit_batch(
    batch: pa.RecordBatch,
    digests: Sequence[np.ndarray],
    byte_bounds: Sequence[np.ndarray],
    base_offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Build a batch of units, converting `byte_bounds` to character offsets in each document.

    `base_offsets` is the number of characters that precede each text in its document.
    """
    data, offsets = utf8_bytes(batch["text"])
    row_indices = offsets.searchsorted(byte_bounds[0], "right") - 1
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    starts, ends, origins = (
        pos - continuations.searchsorted(pos) for pos in (*byte_bounds, offsets[:-1])
    )
    origins = (origins - base_offsets)[row_indices]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_indices),
            **{
                name: values.view(np.int64)
                for name, values in zip(_DIGEST_KEYS, digests)
            },
            "start": (starts - origins).astype(np.int32),
            "end": (ends - origins).astype(np.int32),
        }
    )


def _split_units(
    data: np.ndarray,
    offsets: np.ndarray,
    words: Words,
    separator: re.Pattern,
    min_words: int,
) -> np.ndarray:
    """Return each unit's first word index, word count, and start and end byte offsets.

    The byte range includes the trailing separator.
    """
    separator_ends = [
        match.end()
        for start, end in zip(offsets, offsets[1:])
        for match in separator.finditer(data.data, start, end)
    ]
    byte_bounds = np.union1d(offsets, np.array(separator_ends, np.int64))
    word_bounds = words.starts.searchsorted(byte_bounds)
    units = np.array(
        [word_bounds[:-1], np.diff(word_bounds), byte_bounds[:-1], byte_bounds[1:]]
    )
    return units[:, units[1] >= min_words]


def _window_starts(words: Words, size: int) -> np.ndarray:
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - size + 1, 0))


def _anchored_runs(
    words: Words, anchor_hasher: RollingHasher, size: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows with the same anchor position into runs.

    Returns the first word index, word count and anchor hash of each run.
    """
    # Only affects performance: shorter anchors produce fewer runs but more chance matches.
    anchor_size = size // 3 + 1
    digests = anchor_hasher(np.arange(len(words.ids) - anchor_size + 1), anchor_size)
    starts = _window_starts(words, size)
    anchors = digests[starts]
    shifts = np.zeros_like(starts)
    for shift in range(1, size - anchor_size + 1):
        candidates = digests[starts + shift]
        shifts[candidates < anchors] = shift
        np.minimum(anchors, candidates, out=anchors)
    run_offsets = run_starts(starts + shifts)
    return (
        starts[run_offsets],
        np.diff(run_offsets, append=len(starts)) + size - 1,
        anchors[run_offsets],
    )
