import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id
from tokenizers import Tokenizer

from landfall.llm import queries, token_files, tokenizing
from landfall.llm.frames import select_keyed_texts
from landfall.llm.rans import FrequencyTable, decode_block, encode_block
from landfall.llm.token_files import read_token_range, read_tokens, write_tokens
from landfall.llm.tokenizing import TextEncoder
from landfall.session import session_settings
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, sort_rows, generate_text, with_clashes

# Characters and fragments that the tokenizer's split pattern treats as special cases.
EDGE_CASE_CHARS = [
    *"aZé字😀1٣.,'\"_\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000€",
    *" \n" * 6,
]
EDGE_CASE_CHARS += ["'s", "'ll", "word", "Жуːк", "exceedingly" * 2]


def get_tokenizer_path(name: str = queries.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40), max_size=300),
    st.integers(1, 9),
    st.integers(1, 9),
    st.data(),
)
def test_block_round_trips_in_full_and_by_range(ids, lanes, steps, data):
    ids = np.array(ids, np.int64)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=41))
    block = encode_block(ids, table, lanes, steps)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert decode_block(block, table).tolist() == ids.tolist()
    assert decode_block(block, table, start, stop).tolist() == ids[start:stop].tolist()


def test_encoded_block_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(1).zipf(1.2, 600_000) % 70_000
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    block = encode_block(ids, table)
    assert np.array_equal(decode_block(block, table), ids)
    assert len(block) < 1.07 * -np.log2(counts[ids] / len(ids)).sum() / 8


def test_raises_on_corrupt_block_wrong_table_or_zero_frequency_id():
    # Simulate corruption by flipping one bit.
    table, wrong_table = map(
        FrequencyTable.from_counts, np.array([[5, 3, 0], [1, 1, 1]])
    )
    block = encode_block(np.arange(500) % 2, table)
    corrupted = block[:32] + bytes([block[32] ^ 1]) + block[33:-4]
    with pytest.raises(ValueError, match="damaged"):
        decode_block(corrupted + block[-4:], table)
    with pytest.raises(ValueError, match="checksum"):
        decode_block(corrupted + zlib.crc32(corrupted).to_bytes(4, "little"), table)
    with pytest.raises(ValueError, match="another frequency table"):
        decode_block(block, wrong_table)
    with pytest.raises(ValueError, match="no slot"):
        encode_block(np.array([2]), table)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_memoized_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_SLOTS", 500)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(8)
    encoder = TextEncoder(reference_tokenizer.to_str())
    for _ in range(40):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(14)))
            for _ in range(200)
        ]
        texts += [None, f"{texts[0]}<|endoftext|>{texts[1]}"]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_token_ids(reference_tokenizer, text) for text in texts]


def test_edge_case_rows_round_trip_in_order_for_full_and_range_reads(
    spark, tokenizer, tmp_path
):
    rng = random.Random(9)
    output_dir = str(tmp_path / "tokens")
    rows = [
        (i * 7 % 101 - 50, generate_text(rng, rng.randrange(60))) for i in range(100)
    ]
    rows += [(200, None), (201, ""), (None, "last"), (202, generate_text(rng, 50_000))]
    rows += [(203, "the same row again")] * 50
    documents = with_clashes(make_df(spark, rows))
    write_tokens(documents, output_dir, get_tokenizer_path(), 70_000, block_bytes=999)

    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 70_000])
        for doc_id, text in sort_rows(rows)
    ]
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    actual = read_tokens(spark, output_dir).orderBy("start").collect()
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, start, len(ids), ids) for (doc_id, ids), start in zip(expected, starts)
    ]

    chunks = sorted(read_token_range(spark, output_dir, 777, 20_000).collect())
    all_token_ids = np.array([token for _, ids in expected for token in ids], "<u4")
    assert chunks[0].start == 777
    assert b"".join(row.ids for row in chunks) == all_token_ids[777:20_000].tobytes()
    with pytest.raises(FileExistsError):
        write_tokens(make_df(spark, rows), output_dir, get_tokenizer_path(), 2)


def test_sample_data_summary_matches_reference_tokenizer(spark, tokenizer, small):
    documents = (
        pq.read_table(f"{small}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected, start = [], 0
    for document in documents:
        ids = np.array([*encode_token_ids(tokenizer, document["text"]), 2], "<u4")
        expected.append((document["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.token_round_trip(spark, small), expected)


def test_empty_input_writes_no_blocks(spark):
    assert queries.write_and_summarize_tokens(make_df(spark, [])).isEmpty()


def test_shards_do_not_exceed_size_limit(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 1000)
    parallelism = spark.sparkContext.defaultParallelism
    documents = make_df(
        spark, [(doc_id, "word " * 10) for doc_id in range(20 * parallelism + 19)]
    )
    shards = token_files._shard_texts(select_keyed_texts(documents))
    sizes = (
        shards.groupBy(spark_partition_id()).agg(F.sum(octet_length("text"))).collect()
    )
    assert max(size for _, size in sizes) <= 1000


def test_encoding_and_decoding_use_bounded_batch_sizes(spark, monkeypatch):
    original_single_rows = token_files._single_rows

    def single_rows_with_size_check(batches):
        for batch in batches:
            assert batch.slice(0, batch.num_rows - 1).nbytes < 1_100_000
            yield from original_single_rows([batch])

    monkeypatch.setattr(token_files, "_single_rows", single_rows_with_size_check)
    text_expr = "repeat(concat(' ', sha2(string(id), 256)), 1000) AS text"
    documents = spark.range(100).selectExpr("id AS doc_id", text_expr)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert queries.write_and_summarize_tokens(documents).count() == 100
