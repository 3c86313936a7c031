import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from landfall.llm import language, queries
from landfall.llm.language import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, with_clashes

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "sen"],
    "bb": ["zhé", "vor", "prü", "dax", "qui"],
}


def generate_language_text(lang: str, seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(90, "unlabelled words", None), (91, None, "cc"), (92, "123 !", "dd")]
    return fit_dictionaries(with_clashes(make_df(spark, rows)))


def test_fit_uses_only_labelled_texts_containing_letters(dictionaries):
    assert list(dictionaries) == ["aa", "bb"]


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    labels = queries.read_table(spark, data_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, data_dir).join(labels, "doc_id").collect()
    )

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_held_out_labels_do_not_leak_into_predictions(spark, small, tmp_path):
    documents = queries.read_table(spark, small, "documents")
    corrupted_lang = when(queries.is_held_out(), "xx").otherwise(col("lang"))
    documents.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        *(
            queries.document_languages(spark, data_dir)
            for data_dir in (small, str(tmp_path))
        )
    )


def test_handles_edge_case_rows(spark, dictionaries):
    mostly_bb_text = (
        generate_language_text("aa", 1, 500)
        + " "
        + generate_language_text("bb", 2, 50_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "42 -- 7!"),
        (4, "Совершенно другой алфавит, и только он"),
    ]
    rows += [(5, generate_language_text("bb", 50).upper().replace(" ", "!! "))] * 2 + [
        (None, mostly_bb_text)
    ]
    documents = with_clashes(make_df(spark, rows)).withColumnRenamed("lang", "score")

    assert_rows_equal(
        identify_languages(documents, dictionaries).selectExpr(
            "doc_id", "lang_pred", "score > 0.01", "rejected"
        ),
        [(doc_id, "und", False, True) for doc_id in (1, 2, 3)]
        + [
            (4, "aa", False, True),
            *[(5, "bb", True, False)] * 2,
            (None, "bb", True, False),
        ],
    )
    expected = documents.filter("doc_id = 5 OR doc_id IS NULL")
    assert_rows_equal(drop_unidentified(documents, dictionaries), expected)


def test_identifies_two_word_texts(spark, dictionaries):
    rows = [
        (seed, generate_language_text(lang, seed, words=2), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    predictions = identify_languages(make_df(spark, rows), dictionaries)
    assert predictions.filter("rejected OR lang_pred <> lang").isEmpty()


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = {"second": dictionaries["aa"], "first": dictionaries["aa"]}
    predictions = identify_languages(
        make_df(spark, [(1, generate_language_text("aa", 70))]), identical_dictionaries
    )
    assert_rows_equal(
        predictions.select("lang_pred", "score", "rejected"), [("first", 0.0, True)]
    )


def test_empty_training_set_identifies_no_languages(spark):
    assert fit_dictionaries(make_df(spark, [])) == {}
    assert identify_languages(make_df(spark, []), {}).isEmpty()
    assert (
        identify_languages(make_df(spark, [(1, "words")]), {}).first().lang_pred
        == "und"
    )


def test_fit_raises_on_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(make_df(spark, [(1, "word", label) for label in "abc"]))
