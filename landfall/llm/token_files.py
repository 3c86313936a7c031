"""Distributed reading and writing of a corpus as entropy-coded token ids.

A token folder contains:

* `blocks/`: one row per block of complete documents, stored as Parquet so that any Spark-supported
  file system works and failed tasks leave no partial output. Each row has the block's global
  `start` and `end` token offsets, its `doc_ids`, their `lengths`, and the encoded `block` in the
  `landfall.llm.rans` format.
* `manifest.json`: the frequency table shared by all blocks. It is written last, so a folder
  without it is incomplete.
"""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from landfall import files
from landfall.llm.arrays import lengths_to_offsets, releasing_memory, slice_text_batches
from landfall.llm.frames import select_keyed_texts, passes
from landfall.llm.rans import FrequencyTable, decode_block, encode_block
from landfall.llm.tokenizing import TextEncoder
from landfall.session import session_settings

# Each task sorts its entire shard on the heap, and executors rarely release heap once it has grown.
SHARD_BYTES = 32 << 20
BLOCK_BYTES = 2 << 20

# By default, Spark's Parquet reader loads 4,096 rows per batch regardless of row size.
_TEXT_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}
_BLOCK_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
}

_BLOCKS, _MANIFEST = "blocks", "manifest.json"
_DOCUMENT_FIELDS = "doc_ids array<long>, lengths array<long>"
_RAW_BLOCK_SCHEMA = f"shard int, start long, end long, {_DOCUMENT_FIELDS}, ids binary, counts map<long, long>"
_ENCODED_BLOCK_SCHEMA = f"start long, end long, {_DOCUMENT_FIELDS}, block binary"


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new token folder.

    `tokenizer_path` is a `tokenizers` JSON file, needed only on the machine that submits the job.
    Documents are sorted by doc_id ascending, nulls last, with ties broken by text hash.
    Duplicate rows are preserved. Null text is treated as empty and yields only `end_id`, other
    columns are ignored, and empty input produces a folder with no blocks. Each block covers about
    `block_bytes` of text. The frequency table is built from every token in the corpus.
    """
    spark = documents.sparkSession
    if files.exists(spark, files.join(folder, _BLOCKS)):
        raise FileExistsError(f"{folder} holds token ids already")
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    counts = np.zeros(max(end_id, *tokenizer.get_vocab().values()) + 1, np.int64)
    id_type = np.min_scalar_type(len(counts) - 1)

    with passes(spark) as checkpoint:
        tokenize = partial(
            _build_raw_blocks, tokenizer.to_str(), end_id, id_type, block_bytes
        )
        with session_settings(spark, _TEXT_SETTINGS):
            raw_blocks = checkpoint(
                _shard_texts(select_keyed_texts(documents)).mapInArrow(
                    tokenize, _RAW_BLOCK_SCHEMA
                )
            )
        # Only one count per token id and one size per shard are collected to the driver.
        for token_id, count in (
            raw_blocks.select(explode("counts")).groupBy("key").sum("value").collect()
        ):
            counts[token_id] = count
        shard_sizes = dict(sorted(raw_blocks.groupBy("shard").max("end").collect()))
        shard_starts = dict(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        )

        table = FrequencyTable.from_counts(counts)
        encode = partial(_encode_blocks, table, shard_starts, id_type)
        encoded_blocks = raw_blocks.drop("counts").mapInArrow(
            encode, _ENCODED_BLOCK_SCHEMA
        )
        with limit_block_batch_size(spark):
            encoded_blocks.write.parquet(
                files.join(folder, _BLOCKS), compression="none"
            )

    manifest = dict(
        end_id=end_id, ids=int(counts.sum()), frequencies=table.frequencies.tolist()
    )
    files.create_text_atomic(spark, folder, _MANIFEST, json.dumps(manifest))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, global `start`, `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers; read them with `np.frombuffer(ids, "<u4")`.
    A corrupt block fails the read.
    """
    table, blocks = _open_token_folder(spark, folder)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return blocks.mapInArrow(partial(_decode_documents, table), schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at global offsets [`start`, `stop`) as rows of `start` and `ids`.

    Only blocks overlapping the range are read, and each is decoded from its nearest checkpoint.
    """
    table, blocks = _open_token_folder(spark, folder)

    @arrow_udf("binary")
    def decode_range(block_starts: pa.Array, encoded_blocks: pa.Array) -> pa.Array:
        id_slices = (
            decode_block(
                block.as_py(), table, max(start - block_start, 0), stop - block_start
            )
            for block_start, block in zip(block_starts.to_pylist(), encoded_blocks)
        )
        return pa.array(map(np.ndarray.tobytes, id_slices), pa.binary())

    slice_start = greatest("start", lit(start))
    slice_end = least("end", lit(stop))
    overlapping = blocks.filter(
        (col("end") > start) & (col("start") < stop) & (slice_start < slice_end)
    )
    return overlapping.select(
        slice_start.alias("start"), decode_range("start", "block").alias("ids")
    )


def limit_block_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits batches to one or two blocks instead of a full split."""
    return session_settings(spark, _BLOCK_SETTINGS)


def _open_token_folder(
    spark: SparkSession, folder: str
) -> tuple[FrequencyTable, DataFrame]:
    manifest = json.loads(files.read_text(spark, files.join(folder, _MANIFEST)))
    table = FrequencyTable(manifest["frequencies"])
    return table, spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(
        files.join(folder, _BLOCKS)
    )


def _shard_texts(texts: DataFrame) -> DataFrame:
    """Range-partition and sort the texts.

    Shards are small enough to sort in little memory, yet large enough that most words repeat.
    """
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = parallelism * (total_bytes // (parallelism * SHARD_BYTES) + 1)
    # The last key acts as a salt, letting a heavily duplicated row span several shards.
    sort_keys = "doc.unnumbered", "doc.doc_id", "doc.text_hash", "origin"
    sharded = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        num_shards, *sort_keys
    )
    return sharded.sortWithinPartitions(*sort_keys).select("doc.doc_id", "text")


@releasing_memory
def _build_raw_blocks(
    definition: str,
    end_id: int,
    id_type: np.dtype,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a shard into uncompressed blocks with shard-relative offsets and token counts."""
    encoder = TextEncoder(definition)
    shard = TaskContext.get().partitionId()
    start = 0
    for batch in slice_text_batches(batches, block_bytes):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "start": [start],
                "end": [start + len(ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "lengths": [np.diff(offsets) + 1],
                "ids": [ids.tobytes()],
                "counts": pa.MapArray.from_arrays(
                    [0, len(distinct_ids)], distinct_ids, counts[distinct_ids]
                ),
            }
        )
        start += len(ids)


def _encode_blocks(
    table: FrequencyTable,
    shard_starts: dict[int, int],
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _single_rows(batches):
        shard_start = shard_starts[row["shard"][0].as_py()]
        ids = np.frombuffer(row["ids"][0].as_buffer(), id_type)
        yield pa.record_batch(
            {
                "start": row["start"].to_numpy() + shard_start,
                "end": row["end"].to_numpy() + shard_start,
                "doc_ids": row["doc_ids"],
                "lengths": row["lengths"],
                "block": [encode_block(ids, table)],
            }
        )


@releasing_memory
def _decode_documents(
    table: FrequencyTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _single_rows(batches):
        ids = decode_block(row["block"][0].as_py(), table)
        lengths = row["lengths"].flatten()
        offsets = lengths_to_offsets(lengths.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": row["doc_ids"].flatten(),
                "start": row["start"][0].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": [
                    doc_tokens.tobytes() for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
        )


def _single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
