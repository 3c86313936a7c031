import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landfall.llm.queries import read_table
from landfall.session import checkpoint_to_scratch
from tests.llm.corpus import with_clashes

# IDs of the synthetic documents added to the sample dataset.
CLEAN, COPY, NEAR_COPY, LEAK, FOREIGN, NO_LETTER, NO_TEXT, LISTED_TWICE = range(
    9001, 9009
)


@pytest.fixture(scope="module")
def planted(small, tmp_path_factory) -> str:
    """Write the sample dataset plus synthetic documents built from its vocabulary, and return the path."""
    data_dir = tmp_path_factory.mktemp("planted")
    rng = random.Random(15)
    documents = pq.read_table(f"{small}/documents.parquet")
    benchmark = pq.read_table(f"{small}/benchmark.parquet")
    words = " ".join(
        row["text"] for row in documents.to_pylist() if row["lang"] == "en"
    ).split()
    clean_text, leak_prefix, duplicate_text = (
        " ".join(rng.choices(words, k=300)) for _ in range(3)
    )
    synthetic_rows = [
        (CLEAN, clean_text),
        (COPY, clean_text),
        (NEAR_COPY, f"The and {clean_text} of the."),
        (LEAK, f"{leak_prefix} {benchmark['text'][0]}"),
        (FOREIGN, "Этот текст написан совсем другими буквами"),
        (NO_LETTER, "1 2 3"),
        (NO_TEXT, None),
        *[(LISTED_TWICE, duplicate_text)] * 2,
    ]
    rows = documents.to_pylist() + [
        {"doc_id": doc_id, "text": text} for doc_id, text in synthetic_rows
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, documents.schema), data_dir / "documents.parquet"
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, planted):
    docs = input_docs = with_clashes(read_table(spark, planted, "documents"))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = checkpoint_to_scratch(stage(spark, docs, planted))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    synthetic_ids = {
        name: [doc_id for doc_id in ids if doc_id >= CLEAN]
        for name, ids in ids_by_stage.items()
    }
    assert synthetic_ids["language_id"] == [
        CLEAN,
        COPY,
        NEAR_COPY,
        LEAK,
        LISTED_TWICE,
        LISTED_TWICE,
    ]
    assert synthetic_ids["near_dedup"] == [CLEAN, LEAK, LISTED_TWICE]
    assert synthetic_ids["decontamination"] == [CLEAN, LISTED_TWICE]
    assert len(ids_by_stage["decontamination"]) > 0.8 * input_docs.count()
    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["decontamination"])
    assert len(ids_by_stage["source_mixing"]) > len(set(ids_by_stage["source_mixing"]))
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"]


def test_empty_input_returns_no_rows(spark, small, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
