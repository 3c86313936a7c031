"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Texts whose signatures match in any LSH band are candidates. Candidates are verified by exact
weighted Jaccard similarity, and each cluster is a connected component of the verified links.
Candidate pairs are never materialized; see `landfall.llm.verification` for details.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    md5,
    min_by,
    octet_length,
    struct,
    to_json,
    unhex,
)

from landfall.llm.arrays import unpack_columns
from landfall.llm.frames import document_key, select_keyed_rows, passes, text_column
from landfall.llm.shingles import RETRY_SETTINGS, WEIGHT_UNIT, build_shingle_vectors
from landfall.llm.verification import BLOCK_FEATURES, find_verified_links
from landfall.llm.weighted_minhash import WeightedSampler, band_keys
from landfall.operators.graphs import connected_components
from landfall.session import CheckpointFn, checkpoint_to_scratch, session_settings


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_samples: int = 5,
    block_features: int = BLOCK_FEATURES,
) -> DataFrame:
    """Return each row's cluster: doc_id, `class_id`, `class_size` (in rows) and `is_duplicate`.

    Two texts are linked if they are identical or the weighted Jaccard similarity of their shingles
    is at least `threshold`. A shingle is `shingle_words` normalized words, or all words of a
    shorter text, weighted by its count times `shingles.inverse_document_frequency`. The default
    bands miss one pair in 20,000 at a similarity of 0.8, and fewer than one in a billion at 0.9.

    `class_id` is the doc_id of the cluster's first document, ordered by doc_id (nulls last) and
    then text hash; all others are duplicates. Null texts are treated as empty, and texts without
    words match only exact copies. Rows with the same doc_id and text get the same result. Other
    columns are ignored. The output also includes the `doc` key from `frames.document_key`.
    Texts are never truncated, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_samples) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and all counts at least 1"
        )
    digest = unhex(md5(coalesce(text_column(), lit("")))).alias("digest")
    byte_length = octet_length(text_column()).alias("bytes")

    with passes(documents.sparkSession) as keep:
        rows = keep(documents.select(document_key(), digest, byte_length))
        row_count, text_bytes = rows.select(count("*"), F.sum("bytes")).first()
        texts = documents.select(digest, text_column())
        vectors = build_shingle_vectors(
            texts, row_count, text_bytes or 0, shingle_words, threshold
        )
        vectors = vectors.dropDuplicates(["digest"])
        with session_settings(documents.sparkSession, RETRY_SETTINGS):
            vectors = keep(
                vectors.withColumn("bands", _band_column(bands, band_samples))
            )
        links = find_verified_links(vectors, threshold, block_features, keep)
        return checkpoint_to_scratch(
            _assign_classes(rows, connected_components(links), keep)
        )


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Return the first document's row, unchanged, for each cluster from `near_duplicate_classes`.

    Among rows with the same doc_id and text, the one whose other columns sort first is kept.
    """
    canonical_docs = near_duplicate_classes(documents, **settings).filter(
        "NOT is_duplicate"
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    unique_rows = (
        select_keyed_rows(documents)
        .groupBy("doc")
        .agg(min_by("row", tiebreaker).alias("row"))
    )
    return unique_rows.join(canonical_docs.select("doc").distinct(), "doc").select(
        "row.*"
    )


def _band_column(bands: int, band_samples: int) -> Column:
    def compute_band_keys(
        sampler: WeightedSampler, digest: bytes, packed: bytes, total_weight: int
    ) -> np.ndarray:
        features, weights = unpack_columns(packed)
        if unique_weight := total_weight - weights.sum():
            # Represent all shingles unique to this text with a single feature, also unique to it.
            features = np.append(features, np.frombuffer(digest, np.int64, 1))
            weights = np.append(weights, unique_weight)
        return band_keys(sampler.signature(features, weights / WEIGHT_UNIT), bands)

    @arrow_udf("array<long>")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler = None
        for vectors in batches:
            sampler = sampler or WeightedSampler(bands * band_samples)
            sketches = (
                compute_band_keys(sampler, *vector.as_py().values())
                for vector in vectors
            )
            yield pa.array(sketches, pa.list_(pa.int64()))

    return compute_sketches(struct("digest", "features", "weight"))


def _assign_classes(
    rows: DataFrame, components: DataFrame, keep: CheckpointFn
) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "digest"), "digest", "left"
    )
    labelled = keep(
        labelled.select("doc", coalesce("component", "digest").alias("component"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min("doc").alias("first"), count("*").alias("class_size")
    )
    return labelled.join(keep(clusters), "component").select(
        "doc",
        "doc.doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("doc") != col("first")).alias("is_duplicate"),
    )
