"""Approximate nearest neighbours by inner product, using an inverted file (IVF) of rotated vectors.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated
and split into equal-sized shards, so a list skewed by duplicates spans several shards. A search
routes each query to the shards containing its probed lists. Each task scans one shard for one
batch of queries using `adaptive_scan`, and emits only the top-k candidates per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from landfall.llm.adaptive_scan import (
    TopKScanner,
    Vectors,
    compute_pruning_ratios,
    random_rotation,
)
from landfall.llm.arrays import lengths_to_offsets, concat_ranges
from landfall.llm.frames import passes
from landfall.session import checkpoint_to_scratch

SHARD_VALUES = 1 << 20
QUERIES_PER_TASK = 4096
SIGNIFICANCE = 0.002

_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class IndexLayout:
    """List and shard layout. Its size depends on the training sample, not the full dataset."""

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    shard_rows: int

    def affinities(
        self, vectors: np.ndarray, list_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each vector's cosine similarity to all centroids, or to those of `list_ids`."""
        return (
            _normalize_vectors(vectors)
            @ (self.centroids if list_ids is None else self.centroids[list_ids]).T
        )

    def route(self, similarities: np.ndarray, probes: int, min_rows: int) -> dict:
        """Return a query's `shards` and the minimum similarity (`least`) of its probed lists."""
        order = np.argsort(-similarities)
        list_ids = order[
            : max(probes, self.list_sizes[order].cumsum().searchsorted(min_rows) + 1)
        ]
        offsets = lengths_to_offsets(self.list_sizes)
        first = offsets[list_ids] // self.shard_rows
        last = (offsets[list_ids + 1] - 1) // self.shard_rows
        shards = np.unique(concat_ranges(first, last + 1 - first))
        return {"shards": shards, "least": similarities[list_ids[-1]]}


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index stored in the shared scratch space.

    `members` maps each vec_id to its inverted list. `segments` has one row per (shard, list), with
    the original vectors and rotated column blocks serialized as bytes.
    """

    layout: IndexLayout
    members: DataFrame
    segments: DataFrame


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the valid (vec_id, embedding) rows, cast to double precision.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    return (
        _filter_valid_rows(df)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, recall: float = 0.97
) -> DataFrame:
    """Index `vectors`, tune the probe count for the target recall, and `search` for all queries.

    Both inputs have (vec_id, embedding) rows, and other columns are ignored. Rows are filtered by
    `select_valid_vectors`; if either input has no valid rows, the result is empty.
    """
    index = build_index(vectors)
    return search(
        index, queries, count, probes_for_recall(index, queries, count, recall)
    )


def build_index(
    vectors: DataFrame,
    sample_rows: int = 1 << 15,
    block_width: int | None = None,
    shard_values: int = SHARD_VALUES,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of the (vec_id, embedding) rows that pass `select_valid_vectors`.

    Centroids are fitted on at most `sample_rows` vectors, sampled by hash. For n vectors there are
    about sqrt(n) lists, capped at one per 16 sampled rows. Shorter vectors are zero-padded. Each
    shard holds about `shard_values` components.
    """
    shape_aggs = F.count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    total_rows, dimensions = _filter_valid_rows(vectors).select(*shape_aggs).first()
    sample = _to_matrix(
        _sample_vectors(vectors, total_rows, sample_rows).toArrow()["embedding"],
        dimensions,
    )
    centroids = _fit_spherical_kmeans(
        sample, min(math.isqrt(total_rows), len(sample) // 16), seed
    )
    rotation = random_rotation(
        dimensions, block_width or min(32, -(-dimensions // 3)), seed
    )

    with passes(vectors.sparkSession) as keep:
        members = keep(
            select_valid_vectors(vectors).withColumn(
                "list", _assign_inverted_list(centroids)
            )
        )
        list_sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in members.groupBy("list").count().collect():
            list_sizes[list_id] = size
        layout = IndexLayout(
            rotation, centroids, list_sizes, max(1, shard_values // dimensions)
        )
        segments = checkpoint_to_scratch(_build_segments(members, layout))
        return VectorIndex(
            layout, checkpoint_to_scratch(members.drop("embedding")), segments
        )


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    probes: int,
    significance: float = SIGNIFICANCE,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return each query's top `count` neighbours: query_id, 1-based `rank`, vec_id and `score`.

    Queries are (vec_id, embedding) rows filtered by `select_valid_vectors`. A vector with the same
    id as the query is excluded. The score is the exact double-precision inner product of the
    original vectors, and ties go to the smaller vec_id. Each query probes its `probes` nearest
    lists, or more if they hold too few vectors, so it gets fewer rows only if the index is too
    small. Each pruning test discards a true neighbour with probability at most `significance`.
    """
    if count < 1 or probes < 1:
        raise ValueError("count and probes must be at least 1")
    layout = index.layout
    num_blocks, _, block_width = layout.rotation.shape
    pruning_ratios = compute_pruning_ratios(num_blocks, block_width, significance)

    routes = select_valid_vectors(queries).withColumn(
        "route", _route_queries(layout, probes, count + 1)
    )
    shard_queries = checkpoint_to_scratch(routes).select(
        "vec_id", "embedding", "route.least", explode("route.shards").alias("shard")
    )
    task_counts = shard_queries.groupBy("shard").agg(
        ceil(F.count("*") / queries_per_task).alias("tasks")
    )
    task_counts = checkpoint_to_scratch(task_counts.hint("rebalance"))
    salted_queries = shard_queries.join(task_counts, "shard").withColumn(
        "task", pmod(xxhash64("vec_id"), "tasks")
    )
    task_ids = explode(sequence(lit(0), col("tasks") - 1))
    segments = index.segments.join(task_counts, "shard").withColumn("task", task_ids)

    def scan(task_queries: pa.Table, task_segments: pa.Table) -> pa.Table:
        return _scan_shard(task_queries, task_segments, layout, count, pruning_ratios)

    candidates = (
        salted_queries.drop("tasks")
        .groupBy("shard", "task")
        .cogroup(segments.drop("tasks").groupBy("shard", "task"))
        .applyInArrow(scan, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= count)


def exhaustive_search(index: VectorIndex, queries: DataFrame, count: int) -> DataFrame:
    """Return the exact nearest neighbours by searching every list without probabilistic pruning."""
    return search(index, queries, count, len(index.layout.centroids), significance=0)


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    recall: float,
    sample_queries: int = 200,
) -> int:
    """Estimate how many lists to probe to reach the target recall.

    Ground truth comes from an `exhaustive_search` for at most `sample_queries` queries.
    """
    sample = checkpoint_to_scratch(
        _sample_vectors(queries, _filter_valid_rows(queries).count(), sample_queries)
    )
    ground_truth = broadcast(exhaustive_search(index, sample, count))
    neighbour_lists = index.members.join(ground_truth, "vec_id").groupBy(
        col("query_id").alias("vec_id")
    )
    neighbour_lists = (
        neighbour_lists.agg(collect_list("list").alias("lists"))
        .join(sample, "vec_id")
        .toArrow()
    )
    if not len(neighbour_lists):
        return 1
    query_matrix = _to_matrix(
        neighbour_lists["embedding"], index.layout.centroids.shape[1]
    )
    list_ranks = (
        np.argsort(-index.layout.affinities(query_matrix), axis=1).argsort(axis=1) + 1
    )
    required_probes = np.concatenate(
        [
            ranks[ids]
            for ranks, ids in zip(list_ranks, neighbour_lists["lists"].to_pylist())
        ]
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _sample_vectors(vectors: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` valid vectors deterministically, regardless of partitioning."""
    uniform = xxhash64("vec_id") / 2.0**64 + 0.5
    oversampled = select_valid_vectors(vectors).filter(
        uniform * total_rows <= 1.2 * max_rows
    )
    return oversampled.orderBy(uniform, "vec_id").limit(max_rows)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to `dimensions`.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    fixed_size = pc.list_slice(embeddings, 0, dimensions, return_fixed_size_list=True)
    return pc.list_flatten(fixed_size).fill_null(0.0).to_numpy().reshape(-1, dimensions)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _fit_spherical_kmeans(
    sample: np.ndarray, count: int, seed: int, iterations: int = 10
) -> np.ndarray:
    """Fit up to `count` distinct unit-length centroids, always returning at least one."""
    if count < 2:
        return np.eye(1, sample.shape[1])
    points = np.unique(_normalize_vectors(sample).astype(np.float32), axis=0)
    centroids = np.random.default_rng(seed).permutation(points)[:count]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids), points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_vectors(sums), centroids
        )
    return centroids.astype(np.float64)


def _assign_inverted_list(centroids: np.ndarray) -> Column:
    @arrow_udf("long")
    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                _to_matrix(embeddings, centroids.shape[1]), centroids
            )
        )

    return find_nearest_list("embedding")


def _route_queries(layout: IndexLayout, probes: int, min_rows: int) -> Column:
    @arrow_udf("struct<shards: array<long>, least: double>")
    def route(embeddings: pa.Array) -> pa.Array:
        vectors = _to_matrix(embeddings, layout.centroids.shape[1])
        routes = [
            layout.route(similarities, probes, min_rows)
            for start in range(0, len(vectors), _ROWS_PER_BATCH)
            for similarities in layout.affinities(
                vectors[start : start + _ROWS_PER_BATCH]
            )
        ]
        return pa.array(
            routes, pa.struct({"shards": pa.list_(pa.int64()), "least": pa.float64()})
        )

    return route("embedding")


def _build_segments(members: DataFrame, layout: IndexLayout) -> DataFrame:
    def serialize_segment(rows: pa.Table) -> pa.Table:
        originals = _to_matrix(rows["embedding"], layout.rotation.shape[1])
        vectors = Vectors.rotated(rows["vec_id"].to_numpy(), originals, layout.rotation)
        serialized = {
            name: [values.tobytes()] for name, values in vars(vectors).items()
        }
        return pa.table(
            {"shard": rows["shard"][:1], "list": rows["list"][:1], **serialized}
        )

    list_offset, list_size = (
        lit(values.tolist())[col("list").cast("int")]
        for values in (lengths_to_offsets(layout.list_sizes), layout.list_sizes)
    )
    position = list_offset + pmod(xxhash64("vec_id"), list_size)
    return (
        members.withColumn("shard", floor(position / layout.shard_rows))
        .groupBy("shard", "list")
        .applyInArrow(
            serialize_segment,
            "shard long, list long, ids binary, originals binary, norms binary, blocks binary",
        )
    )


def _deserialize_vectors(segment: dict, block_width: int) -> Vectors:
    ids = np.frombuffer(segment["ids"], np.int64)
    return Vectors(
        ids,
        np.frombuffer(segment["originals"]).reshape(len(ids), -1),
        np.frombuffer(segment["norms"]),
        np.frombuffer(segment["blocks"], np.float32).reshape(-1, len(ids), block_width),
    )


def _scan_shard(
    queries: pa.Table,
    segments: pa.Table,
    layout: IndexLayout,
    count: int,
    pruning_ratios: np.ndarray,
) -> pa.Table:
    _, dimensions, block_width = layout.rotation.shape
    query_matrix = _to_matrix(queries["embedding"], dimensions)
    query_vectors = Vectors.rotated(
        queries["vec_id"].to_numpy(), query_matrix, layout.rotation
    )
    scanner = TopKScanner(query_vectors, count, pruning_ratios)

    segments = segments.sort_by("list")
    inverted_lists = [
        _deserialize_vectors(segment, block_width) for segment in segments.to_pylist()
    ]
    similarities = layout.affinities(query_matrix, segments["list"].to_numpy())
    is_probed = similarities >= queries["least"].to_numpy()[:, None] - 1e-12
    # Scan each query's nearest list first to raise the pruning threshold for the remaining lists.
    is_nearest = similarities == similarities.max(
        axis=1, keepdims=True, initial=-np.inf
    )
    for probe_mask in (is_probed & is_nearest, is_probed & ~is_nearest):
        for query_mask, candidates in zip(probe_mask.T, inverted_lists):
            scanner.probe(np.flatnonzero(query_mask), candidates)

    rows, cols = np.nonzero(scanner.scores > -np.inf)
    results = (
        query_vectors.ids[rows],
        scanner.ids[rows, cols],
        scanner.scores[rows, cols],
    )
    return pa.table(list(results), ["query_id", "vec_id", "score"])
