"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so unique lines split the corpus into sequences of
repeated lines. Each distinct sequence is added to the suffix array once, however many documents
contain it. Adjacent suffixes with a sufficient longest common prefix (LCP) form an interval, whose
minimum LCP gives the longest run that all of its suffixes start with.
Single-line runs skip the suffix array and are compared with the first occurrence of their id.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from landfall.llm.arrays import slice_text_batches
from landfall.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    passes,
    with_exclusive_prefix_sums,
)
from landfall.llm.spans import remove_spans
from landfall.llm.suffix_array import build_suffix_array
from landfall.llm.words import tokenize_normalized
from landfall.session import CheckpointFn

_NON_BLANK_LINE = re.compile(r"^[^\S\n]*\S.*", re.MULTILINE)
_LINE_TYPE = pa.struct(
    [("line", pa.int32()), ("symbol", pa.int64()), ("alone", pa.bool_())]
)


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 2,
    long_line: int | None = 200,
    min_words: int = 3,
) -> DataFrame:
    """Remove runs of lines that occurred earlier in the same document or in another one.

    A run is at least `min_lines` consecutive lines, or a single line that has at least `min_words`
    tokens (see `tokenize_normalized`), has at least `long_line` characters, or is the entire text.
    This keeps short repeated headings but removes repeated footers, menus and paragraphs.
    Lines are stripped of surrounding whitespace and compared by 64-bit hash. Blank lines neither
    count towards nor end a run, and are kept or removed with the preceding line. Occurrences are
    ordered by doc_id (nulls last), then text hash, then line number.

    Every input row is returned with all its columns and a deduplicated `text`. `remove_spans` adds
    `removed` and `removed_chars`, overwriting any columns with those names. Null and empty texts
    are unchanged. Rows with the same doc_id and text count as one document and get the same result.
    Texts of any length are processed in full, and empty input produces empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    hashed_lines = select_keyed_texts(documents).mapInArrow(
        partial(_line_ids, long_line, min_words),
        f"doc {DOCUMENT_KEY}, line int, symbol long, alone boolean",
    )
    with passes(documents.sparkSession) as keep:
        lines = keep(hashed_lines)
        sequences = keep(_find_repeated_sequences(lines, keep))
        symbols = keep(_deduplicate_sequences(sequences))
        runs = keep(_find_repeated_runs(symbols, min_lines, keep))
        start = col("line") + col("offset")
        duplicate_runs = (
            sequences.join(runs, "sequence")
            .filter(struct("doc", start.alias("line")) > col("earliest"))
            .select(
                "doc",
                start.alias("start"),
                (start + col("length")).alias("end"),
                col("earliest.doc.doc_id").alias("earlier_doc_id"),
            )
        )
        spans = duplicate_runs.unionByName(
            _find_duplicate_single_lines(lines, symbols, keep)
        )
        return remove_spans(documents, spans, _line_boundaries)


def _line_boundaries(text: str) -> list[int]:
    return [*(match.start() for match in _NON_BLANK_LINE.finditer(text)), len(text)]


def _line_ids(
    long_line: int | None, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each non-blank line's number, hash and single-line run flag (`alone`)."""
    for batch in slice_text_batches(batches):
        doc_indices, lines, lines_to_tokenize = [], [], []
        for doc_index, text in enumerate(batch["text"].to_pylist()):
            non_blank_lines = _NON_BLANK_LINE.findall(text or "")
            for line_number, line in enumerate(map(str.strip, non_blank_lines)):
                symbol = xxhash.xxh3_64_intdigest(line.encode()) - (1 << 63)
                is_run = len(non_blank_lines) == 1 or (
                    long_line is not None and len(line) >= long_line
                )
                doc_indices.append(doc_index)
                lines.append((line_number, symbol, is_run))
                lines_to_tokenize.append("" if is_run else line)
        if not lines:
            continue
        line_numbers, symbols, run_flags = pa.array(lines, _LINE_TYPE).flatten()
        has_min_words = pa.array(
            tokenize_normalized(pa.array(lines_to_tokenize)).counts >= min_words
        )
        docs = batch["doc"].take(pa.array(doc_indices, pa.int32()))
        columns = [docs, line_numbers, symbols, pc.or_(run_flags, has_min_words)]
        yield pa.record_batch(columns, ["doc", *_LINE_TYPE.names])


def _find_repeated_sequences(lines: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Return each maximal sequence of repeated lines: doc, first `line`, `lines` and their hash."""
    repeated_symbols = keep(
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    sorted_lines = sort_array(collect_set(struct("line", "symbol"))).alias("lines")
    return (
        lines.join(repeated_symbols, "symbol", "left_semi")
        .groupBy("doc")
        .agg(sorted_lines)
        .select("doc", posexplode("lines").alias("index", "entry"))
        .select("doc", "index", "entry.*")
        .groupBy("doc", (col("line") - col("index")).alias("lines_skipped"))
        .agg(sorted_lines)
        .select(
            "doc",
            col("lines")[0].line.alias("line"),
            "lines",
            xxhash64("lines.symbol").alias("sequence"),
        )
    )


def _deduplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Return the `symbol`, `remaining` lines and `earliest` occurrence per (sequence, offset)."""
    return (
        sequences.groupBy("sequence")
        .agg(F.min(struct("doc", "lines")).alias("first"))
        .select("sequence", "first.*")
        .select(
            "*",
            size("lines").alias("size"),
            posexplode("lines").alias("offset", "entry"),
        )
        .select(
            "sequence",
            "offset",
            "entry.symbol",
            (col("size") - col("offset")).alias("remaining"),
            struct("doc", "entry.line").alias("earliest"),
        )
    )


def _find_duplicate_single_lines(
    lines: DataFrame, symbols: DataFrame, keep: CheckpointFn
) -> DataFrame:
    """Return the span of each single-line run that duplicates an earlier line."""
    first_occurrences = keep(
        symbols.groupBy("symbol").agg(F.min("earliest").alias("earliest"))
    )
    return (
        lines.filter("alone")
        .join(first_occurrences, "symbol")
        .filter(struct("doc", "line") > col("earliest"))
        .select(
            "doc",
            col("line").alias("start"),
            (col("line") + 1).alias("end"),
            col("earliest.doc.doc_id").alias("earlier_doc_id"),
        )
    )


def _find_repeated_runs(
    symbols: DataFrame, min_lines: int, keep: CheckpointFn
) -> DataFrame:
    """Return the `length` and `earliest` occurrence of the run at each (sequence, offset)."""
    suffixes, prefixes = build_suffix_array(symbols, keep)
    ranks = (
        suffixes.join(symbols, ["sequence", "offset"])
        .groupBy("rank")
        .agg(*(F.min(name).alias(name) for name in ("remaining", "earliest")))
        .join(prefixes, "rank")
        .withColumn("opens", (col("lcp") < min_lines).cast("int"))
    )
    ranks = with_exclusive_prefix_sums(ranks, ["rank"], {"interval": "opens"}, keep)
    ranks = keep(ranks.withColumn("interval", col("interval") + col("opens")))
    prefix_length = when(col("opens") == 1, col("remaining")).otherwise(col("lcp"))
    intervals = keep(
        ranks.filter(col("remaining") >= min_lines)
        .groupBy("interval")
        .agg(F.min(prefix_length).alias("length"), F.min("earliest").alias("earliest"))
    )
    runs = ranks.select("rank", "interval").join(intervals, "interval")
    return suffixes.join(runs, "rank").select(
        "sequence", "offset", "length", "earliest"
    )
