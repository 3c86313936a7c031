"""Run each corpus operator with its production settings on a directory of input tables.

The directory contains `documents`, `benchmark`, `pages` and `embeddings` as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from landfall import files
from landfall.llm.decontamination import find_contamination
from landfall.llm.language import fit_dictionaries, identify_languages
from landfall.llm.line_dedup import remove_repeated_lines
from landfall.llm.mixing import plan_mix, rotating_weights
from landfall.llm.near_dedup import near_duplicate_classes
from landfall.llm.neighbours import nearest_neighbours
from landfall.llm.substring_dedup import remove_repeated_substrings
from landfall.llm.token_files import limit_block_batch_size, read_tokens, write_tokens
from landfall.llm.url_filter import ALLOW, BLOCK, classify_pages, create_rule_table
from landfall.session import checkpoint_to_scratch, make_scratch_path

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the one-third holdout split. A null doc_id is never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(documents.filter(~is_held_out()))
    predictions = identify_languages(documents.select("doc_id", "text"), dictionaries)
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def repeated_substrings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate lines and passages from the documents, keeping the first occurrence."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_substrings(documents.select("doc_id", "text"))


def write_and_summarize_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to a new directory, then read them back and summarize each document.

    `output_dir` defaults to a path in the session's scratch space. `tokenizer_dir` defaults to the
    TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    output_dir = output_dir or make_scratch_path(spark, "tokens")
    write_tokens(documents, output_dir, tokenizer_path, END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    summary = read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )
    with limit_block_batch_size(spark):
        return checkpoint_to_scratch(summary)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum in the corpus's token files."""
    return write_and_summarize_tokens(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with the benchmark and the items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce("longest.length", lit(0)).alias("longest_match"),
        col("longest.start").alias("longest_match_start"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's links."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, using source weights 1, 2, 3, 1, ..."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, rotating_weights(documents))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("doc")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vec_id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    )
