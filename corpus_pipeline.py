"""Five-stage pipeline that converts raw documents into token files.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input schema, including any extra columns. Every stage processes texts
of any length without truncation and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES TOKEN_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.decontamination import drop_contaminated
from landfall.llm.language import drop_unidentified, fit_dictionaries
from landfall.llm.mixing import mix_sources, rotating_weights
from landfall.llm.near_dedup import drop_near_duplicates
from landfall.llm.queries import is_held_out, read_table, write_and_summarize_tokens
from landfall.session import build_session, checkpoint_to_scratch, interim_tables


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an unidentified language, null text or no letters.

    Language dictionaries are fitted on the labelled documents that are not held out; if there are
    none, no document can be identified. A document's own label is not used to classify it.
    """
    return drop_unidentified(docs, fit_dictionaries(docs.filter(~is_held_out())))


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near duplicates, keeping each group's lowest doc_id.

    A null doc_id sorts last, and null text is treated as an empty string.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so source word counts follow the weights 1, 2, 3, 1, ...

    The null source sorts last, null text has no words, and duplicate rows are sampled together.
    """
    return mix_sources(docs, rotating_weights(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return its location and checksum.

    Rows are ordered by doc_id, nulls last. Null text is treated as empty and yields only the end
    token.
    """
    return write_and_summarize_tokens(docs, token_folder)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    Token files are written to `token_folder`, which must be new, or by default to the session's
    scratch space. Empty input yields no rows. Extra columns pass through all but the last stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, output_stage) = STAGES
    with interim_tables(spark) as materialize:
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_to_scratch(output_stage(spark, docs, sf_dir, token_folder))


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a table of documents into token files.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token files")
    arguments = parser.parse_args()
    written = run(build_session(), arguments.tables, arguments.token_folder)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
