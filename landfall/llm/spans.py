"""Remove text spans from documents and record their original offsets."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from landfall.llm.frames import select_keyed_rows
from landfall.session import checkpoint_to_scratch

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "earlier_doc_id")]
)
_EDITED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(_SPAN_TYPE))]
)


def remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    boundary_fn: Callable[[str], Sequence[int]] | None = None,
) -> DataFrame:
    """Remove the given spans (doc, start, end, earlier_doc_id) from each document's text.

    Span positions are zero-based character offsets or, if `boundary_fn` is given, indices into the
    offsets it returns for a text. Overlapping and duplicate spans are allowed. Two columns are
    added, replacing any existing columns with the same names:

    * `removed`: the merged spans that were removed, as character offsets into the original text
      (`start` inclusive, `end` exclusive), each with the `earlier_doc_id` of its first span;
    * `removed_chars`: their total length.
    """

    def edit_text(text: str | None, doc_spans: list[dict] | None) -> tuple:
        if not doc_spans:
            return text, []
        offsets = boundary_fn(text) if boundary_fn else range(len(text) + 1)
        removed = [
            (offsets[s["start"]], offsets[s["end"]], s["earlier_doc_id"])
            for s in doc_spans
        ]
        bounds = [0, *(offset for span in removed for offset in span[:2]), len(text)]
        return (
            "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
            removed,
        )

    @arrow_udf(from_arrow_type(_EDITED_TEXT_TYPE))
    def edit_text_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            edit_text(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, span_lists)
        )
        return pa.array(rows, _EDITED_TEXT_TYPE)

    @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def merge_spans_udf(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (_merge_spans(doc_spans.values) for doc_spans in span_lists),
            pa.list_(_SPAN_TYPE),
        )

    span = struct(*_SPAN_TYPE.names)
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    # Checkpoint this side so Spark can split a skewed join key (a heavily duplicated document)
    # across tasks. Merge the spans first so the join shuffles only one per removed range.
    spans_by_doc = checkpoint_to_scratch(
        spans_by_doc.withColumn("spans", merge_spans_udf("spans"))
    )
    removed_chars = aggregate(
        "edited.removed", lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    row = (
        col("row")
        .withField("text", col("edited.text"))
        .withField("removed", col("edited.removed"))
        .withField("removed_chars", removed_chars)
    )
    return (
        select_keyed_rows(documents)
        .join(spans_by_doc, "doc", "left")
        .select(
            "row",
            edit_text_udf(col("row.text").cast("string"), "spans").alias("edited"),
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def _merge_spans(spans: pa.StructArray) -> list[tuple]:
    """Merge adjacent or overlapping spans. The input must be sorted and non-empty."""
    starts = spans.field("start").to_numpy()
    ends = spans.field("end").to_numpy()
    follows_gap = starts[1:] > np.maximum.accumulate(ends)[:-1]
    group_starts = np.flatnonzero(np.append(True, follows_gap))
    earlier_ids = spans.field("earlier_doc_id").take(group_starts).to_pylist()
    return list(
        zip(starts[group_starts], np.maximum.reduceat(ends, group_starts), earlier_ids)
    )
