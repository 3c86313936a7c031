"""Benchmark contamination detection in training documents using suffix arrays.

Each task builds a word-level suffix array for one corpus shard at a time and binary searches it for
every suffix of every benchmark item. The range of matching shard suffixes narrows word by word: at
the window length it contains all occurrences of that window, and it becomes empty where the longest
verbatim match ends. The corpus is never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    flatten,
    floor,
    greatest,
    isnotnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from landfall.llm.arrays import (
    SLICE_BYTES,
    run_start_mask,
    concat_ranges,
    releasing_memory,
    slice_text_batches,
)
from landfall.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    passes,
    text_column,
    with_exclusive_prefix_sums,
)
from landfall.llm.words import tokenize_verbatim
from landfall.session import CheckpointFn, checkpoint_to_scratch

WINDOW_WORDS = 10
BROADCAST_BYTES = 16 << 20

_FINDINGS_SCHEMA = f"""
    doc {DOCUMENT_KEY}, n_words long,
    matches array<struct<start: long, length: long, item_id: string>>,
    longest struct<length: long, start: long, item_id: string, item_start: long>
"""
# Sentinels: _TEXT_END terminates each shard text; _ABSENT is a benchmark symbol that never matches.
_TEXT_END, _ABSENT = -1, -2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = SLICE_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find verbatim overlap between each row of `documents` and benchmark items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any `window_size` consecutive words of an item, or the whole item if it is shorter.
    Positions are zero-based word offsets. The output has doc_id, its `document_key`, and:

    * `n_words` and `n_hit`: the total word count and the number covered by a matching window;
    * `contaminated`: whether any window matches;
    * `item_ids`: the distinct ids of items with a matching window, as sorted strings;
    * `matches`: the maximal spans (start, length, item_id) covered by each item's windows;
    * `longest`: the longest word sequence shared with any item, even if shorter than a window, as
      (length, start, item_id, item_start). Ties go to the greatest struct; null if there is none.

    Null and empty texts have no words in either input. Items with a null id match but are omitted
    from `item_ids`. Duplicate documents each get a row, duplicate items count once, and other
    columns are ignored. A benchmark larger than `broadcast_bytes` is split into parts of that size,
    each requiring one pass over the corpus; an empty benchmark matches nothing.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")
    texts = select_keyed_texts(documents)
    findings = []
    with passes(documents.sparkSession) as checkpoint:
        for items in _split_benchmark(benchmark, broadcast_bytes, checkpoint):
            search = partial(
                _search_shards, _Benchmark(items.toArrow(), window_size), shard_bytes
            )
            findings.append(
                checkpoint_to_scratch(texts.mapInArrow(search, _FINDINGS_SCHEMA))
            )

    n_hit = _count_covered_words(col("matches"))
    return _merge_findings(findings).select(
        "doc",
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        (size("matches") > 0).alias("contaminated"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
        "matches",
        "longest",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the rest unchanged."""
    findings_df = find_contamination(documents, benchmark, window_size)
    contaminated_keys = checkpoint_to_scratch(
        findings_df.filter("contaminated").select("doc").distinct()
    )
    return (
        select_keyed_rows(documents)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


def _split_benchmark(
    benchmark: DataFrame, max_bytes: int, keep: CheckpointFn
) -> list[DataFrame]:
    """Deduplicate the items and split into parts that exceed `max_bytes` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_column()
    )
    items = keep(items.filter(isnotnull("text")).distinct())
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    if (items.select(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        return [items]
    partitioned_df = with_exclusive_prefix_sums(
        items, ["item_id", "text"], {"part": item_bytes}, keep
    )
    partitioned_df = keep(
        partitioned_df.withColumn("part", floor(col("part") / max_bytes))
    )
    parts = partitioned_df.select("part").distinct().collect()
    return [partitioned_df.filter(col("part") == part).drop("part") for part, in parts]


def _merge_findings(findings: list[DataFrame]) -> DataFrame:
    """Merge the findings from all benchmark parts into a single result."""
    if len(findings) == 1:
        return findings[0]
    merged_df = (
        reduce(DataFrame.union, findings)
        .groupBy("doc")
        .agg(
            sort_array(flatten(collect_set("matches"))).alias("matches"),
            F.max("longest").alias("longest"),
        )
    )
    return (
        findings[0]
        .select("doc", "n_words")
        .join(checkpoint_to_scratch(merged_df), "doc")
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the word positions covered by at least one span. Spans must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(covered.alias("covered"), max_end.alias("reach"))

    def add_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.start + match.length)
        return make_state(
            acc.covered + max_end - greatest(acc.reach, match.start), max_end
        )

    zero = lit(0).cast("long")
    return aggregate(matches, make_state(zero, zero), add_match).covered


class _WordSequence:
    """Tokenized texts concatenated into one `symbols` array, with `sentinel` after each text."""

    def __init__(self, texts: pa.Array, sentinel: int):
        words = tokenize_verbatim(texts)
        self.vocabulary = words.vocabulary
        self.counts = words.counts
        self.symbols = np.insert(words.ids, words.bounds[1:], sentinel)
        self.text_starts = words.bounds[:-1] + np.arange(len(texts))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = self.text_starts.searchsorted(positions, "right") - 1
        return text_indices, positions - self.text_starts[text_indices]


class _Benchmark(_WordSequence):
    def __init__(self, items: pa.Table, window_size: int):
        items = items.sort_by("item_id", null_placement="at_start")
        super().__init__(items["text"].combine_chunks(), _ABSENT)
        self.item_ids = items["item_id"].combine_chunks()
        self.windows = np.repeat(np.minimum(self.counts, window_size), self.counts + 1)

    def spelt_like(self, shard: _WordSequence) -> np.ndarray:
        """Re-encode the benchmark symbols using the shard's vocabulary."""
        word_ids = (
            pc.index_in(self.vocabulary, shard.vocabulary).fill_null(_ABSENT).to_numpy()
        )
        return np.append(word_ids, [_ABSENT, _ABSENT])[self.symbols]


class _Shard(_WordSequence):
    """A batch of documents indexed by a suffix array."""

    def __init__(self, texts: pa.Array, depth: int):
        super().__init__(texts, _TEXT_END)
        self.suffixes = build_suffix_array(self.symbols, depth)

    def search(self, query: np.ndarray) -> Iterator[tuple]:
        """Yield each match length, the `query` suffixes still matching, and their range bounds."""
        probes, length = np.arange(len(query)), 0
        low, high = np.zeros_like(probes), np.full_like(probes, len(self.suffixes))
        while len(probes):
            word = query[probes + length]
            low = self._first_from(word, length, low, high)
            high = self._first_from(word + 1, length, low, high)
            probes, low, high = (values[low < high] for values in (probes, low, high))
            length += 1
            yield length, probes, low, high

    def _first_from(
        self, word: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at `depth` is >= `word`."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.suffixes[middle] + depth] < word[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array exact to `depth` symbols by prefix doubling, re-sorting only ties."""
    count = len(symbols)
    ranks = np.append(symbols.astype(np.int64) - symbols.min() + 1, 0)
    suffixes = np.arange(count)
    tied = np.arange(count)
    prefix_length = 1
    while len(tied) and prefix_length < max(depth, 2):
        starts = suffixes[tied]
        keys = ranks[starts] << 32 | ranks[np.minimum(starts + prefix_length, count)]
        order = keys.argsort()
        suffixes[tied] = starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        ranks[starts] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length = prefix_length * 2
    return suffixes


@releasing_memory
def _search_shards(
    benchmark: _Benchmark, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, shard_bytes):
        shard = _Shard(batch["text"], depth=benchmark.counts.max(initial=0))
        # Length and benchmark position of the longest match starting at each shard position.
        lengths, benchmark_positions = np.zeros((2, len(shard.symbols)), np.int64)
        windows = [np.zeros((3, 0), np.int64)]
        for length, probes, low, high in shard.search(benchmark.spelt_like(shard)):
            distinct = len(low) - 1 - np.unique(low[::-1], return_index=True)[1]
            sizes = (high - low)[distinct]
            positions = shard.suffixes[concat_ranges(low[distinct], sizes)]
            lengths[positions], benchmark_positions[positions] = length, np.repeat(
                probes[distinct], sizes
            )

            is_full_window = benchmark.windows[probes] == length
            if is_full_window.any():
                match_ranges = (
                    benchmark.locate(probes[is_full_window])[0],
                    low[is_full_window],
                    (high - low)[is_full_window],
                )
                items, range_starts, sizes = np.unique(match_ranges, axis=1)
                starts = shard.suffixes[concat_ranges(range_starts, sizes)]
                windows.append(
                    np.array([np.repeat(items, sizes), starts, starts + length])
                )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_words": shard.counts,
                "matches": _merge_match_windows(np.hstack(windows), shard, benchmark),
                "longest": _find_longest_matches(
                    lengths, benchmark_positions, shard, benchmark
                ),
            }
        )


def _merge_match_windows(
    windows: np.ndarray, shard: _Shard, benchmark: _Benchmark
) -> pa.Array:
    """Merge overlapping or adjacent (item, start, end) windows for each document and item."""
    items, starts, ends = windows[:, np.lexsort(windows[1::-1])]
    is_start = run_start_mask(items)
    is_start[1:] |= starts[1:] > ends[:-1]
    items, starts, lengths = (
        items[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)] - starts[is_start],
    )
    order = np.lexsort([items, lengths, starts])
    doc_indices, starts = shard.locate(starts[order])
    fields = starts, lengths[order], benchmark.item_ids.take(items[order])
    offsets = doc_indices.searchsorted(np.arange(len(shard.counts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "length", "item_id"])
    )


def _find_longest_matches(
    lengths: np.ndarray,
    benchmark_positions: np.ndarray,
    shard: _Shard,
    benchmark: _Benchmark,
) -> pa.Array:
    """Return the longest match in each document, or null if it has none."""
    max_keys = np.maximum.reduceat(
        lengths << 32 | np.arange(len(lengths)), shard.text_starts
    )
    length = max_keys >> 32
    position = max_keys & 0xFFFFFFFF
    items, item_starts = benchmark.locate(benchmark_positions[position[length > 0]])
    fields = (
        length[length > 0],
        (position - shard.text_starts)[length > 0],
        benchmark.item_ids.take(items),
        item_starts,
    )
    matches = pa.StructArray.from_arrays(
        fields, ["length", "start", "item_id", "item_start"]
    )
    return matches.take(pa.array(np.cumsum(length > 0) - 1, mask=length == 0))
