from pyspark.sql.functions import inline

from landfall.llm.frames import select_keyed_texts
from landfall.llm.spans import remove_spans
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df


def run_span_removal(spark, rows: list[tuple], spans: list[tuple]):
    """Remove spans from the documents. Each span is a (text, start, end, earlier_doc_id) tuple."""
    documents = make_df(spark, rows)
    spans_df = make_df(
        spark, spans, "text string, start int, end int, earlier_doc_id long"
    )
    return remove_spans(documents, select_keyed_texts(documents).join(spans_df, "text"))


def test_merges_spans_before_joining_to_texts(spark):
    text = "x" * 500
    result = run_span_removal(
        spark, [(2, text)], [(text, start, start + 20, 1) for start in range(400)]
    )
    joined = spark.read.parquet(*result.inputFiles())
    assert_rows_equal(joined.select(inline("spans")), [(0, 419, 1)])


def test_nested_adjacent_and_duplicate_spans_keep_source_doc_of_first_span(spark):
    digits = "0123456789"
    rows = [(1, digits), (1, digits), (1, "abc"), (None, "xyz"), (2, None), (3, "")]
    spans = [
        (digits, *span)
        for span in [(0, 4, 7), (1, 2, 5), (4, 5, 6), (6, 9, 8), (6, 7, 9)]
    ]
    assert_rows_equal(
        run_span_removal(spark, rows, [*spans, ("xyz", 1, 2, None)]).select(
            "doc_id", "text", "removed"
        ),
        [
            *[(1, "59", [(0, 5, 7), (6, 9, 9)])] * 2,
            (1, "abc", []),
            (None, "xz", [(1, 2, None)]),
            (2, None, []),
            (3, "", []),
        ],
    )
