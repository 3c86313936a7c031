"""Verify MinHash LSH candidates without enumerating all candidate pairs.

The most representative text in each band bucket is its hub. Buckets with the same hub form a
neighbourhood, which is partitioned into blocks of bounded size. Texts with too much unique content,
such as pages that only share a template, are pruned by weight alone. Each iteration then does this:

1. Compare each block with the hub. The hub's near-duplicates become linked to it (`settled`); all
   other texts remain unlinked (`loose`).
2. Compare each unlinked text only with the linked texts whose weight outside the hub could cover
   its overlap deficit with the hub.
3. Compare the unlinked texts with each other. While iterations make enough progress, they get a new
   hub in the next one, resolving related duplicate clusters one at a time. Otherwise their blocks
   are compared pairwise.

Connectivity between similar candidates is preserved, and a task's tile holds at most two blocks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.llm.arrays import lengths_to_offsets, concat_ranges, unpack_columns
from landfall.session import CheckpointFn

BLOCK_FEATURES = 1 << 18

# Fixed cost per text, in features, so that the number of texts per block is also bounded.
_TEXT_OVERHEAD = 256
# Unlinked texts get another iteration if they fill more than _FEW_BLOCKS blocks and cost at most
# _WORTHWHILE_PART times as much as the texts just linked. This keeps the iteration count logarithmic.
_FEW_BLOCKS, _WORTHWHILE_PART = 4, 16
_BINS_PER_DOUBLING = 4

_TEXT_COLUMNS = ["digest", "size", "shared", "weight", "rarity"]
_LABELLED_SCHEMA = """
    hub binary, digest binary, size long, shared long, weight long, rarity double,
    label binary, grade long
"""


def find_verified_links(
    vectors: DataFrame, threshold: float, block_features: int, keep: CheckpointFn
) -> DataFrame:
    """Return edges (digest, label) with the same connected components as all similar candidate pairs.

    `vectors` comes from `shingles.build_shingle_vectors`, with one row per digest and its LSH band
    keys in `bands`.
    """

    def link_texts(texts: DataFrame, tiles: Column) -> DataFrame:
        assignments = texts.select("hub", "digest", "label", tiles.alias("tiles"))
        with_vectors = assignments.filter("size(tiles) > 0").join(vectors, "digest")
        by_tile = (
            with_vectors.withColumn("tile", explode("tiles"))
            .drop("tiles")
            .groupBy("hub", "tile")
        )
        return keep(
            by_tile.applyInArrow(
                lambda tile: _link_tile(tile, threshold), _LABELLED_SCHEMA
            )
        )

    # Two texts are similar if their overlap reaches the sum of their required overlaps. Overlap is
    # bounded by a text's shared weight, so its surplus must cover the other text's requirement.
    required_overlap = col("weight") * _min_overlap_ratio(threshold)
    surplus = col("shared") - required_overlap + 1
    can_link = (surplus >= col("least_need")) & (required_overlap <= col("most_spare"))
    hub_aggs = (
        ceil(F.sum(_text_cost()) / block_features).alias("blocks"),
        F.min(required_overlap).alias("least_need"),
        F.max(surplus).alias("most_spare"),
    )

    members = keep(_build_neighbourhoods(vectors, keep))
    labelled_dfs = []
    while True:
        hub_stats = keep(members.groupBy("hub").agg(*hub_aggs))
        members = (
            members.join(hub_stats, "hub")
            .filter(can_link)
            .withColumn("label", col("digest"))
        )
        labelled_dfs.append(
            link_texts(members, _assign_hub_tiles()).filter("digest <> hub")
        )

        bin_costs = keep(
            _compute_bin_costs(
                labelled_dfs[-1], hub_stats.filter("blocks > 1"), block_features
            )
        )
        binned_texts = labelled_dfs[-1].join(bin_costs, ["hub", "grade"])
        num_pending_bins, num_with_next_hub = bin_costs.select(
            F.count("*"), F.count("next_hub")
        ).first()
        if num_pending_bins:
            labelled_dfs.append(
                link_texts(binned_texts, _assign_block_pair_tiles(block_features))
            )
        if not num_with_next_hub:
            return reduce(DataFrame.union, labelled_dfs).select("digest", "label")
        remaining = binned_texts.filter(_is_unlinked_to_hub() & isnotnull("next_hub"))
        members = keep(
            remaining.select(col("next_hub").alias("hub"), *_TEXT_COLUMNS).distinct()
        )


def _min_overlap_ratio(threshold: float) -> float:
    """Return the minimum overlap of two similar texts as a fraction of their summed weights."""
    return threshold / (1 + threshold)


def _text_cost() -> Column:
    return col("size") + _TEXT_OVERHEAD


def _is_unlinked_to_hub() -> Column:
    return col("label") != col("hub")


def _index_range(start: Column, count: Column) -> Column:
    return when(count > 0, sequence(start, start + count - 1)).otherwise(array())


def _build_neighbourhoods(vectors: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Return distinct (`hub`, text) rows, without features, for buckets with multiple texts."""
    entries = vectors.select(*_TEXT_COLUMNS, explode("bands").alias("bucket"))
    hubs = keep(
        entries.groupBy("bucket")
        .agg(
            F.min(struct("rarity", "digest")).digest.alias("hub"),
            F.count("*").alias("texts"),
        )
        .filter("texts > 1")
    )
    return entries.join(hubs, "bucket").select("hub", *_TEXT_COLUMNS).distinct()


def _assign_hub_tiles() -> Column:
    """Hash each text to one of its neighbourhood's `blocks`, and replicate the hub to all."""
    hash_block = pmod(xxhash64("digest"), "blocks")
    all_blocks = _index_range(lit(0), col("blocks"))
    return when(col("digest") == col("hub"), all_blocks).otherwise(array(hash_block))


def _compute_bin_costs(
    texts: DataFrame, multi_block_hubs: DataFrame, block_features: int
) -> DataFrame:
    """Compute the cost per bin (`grade`) of multi-block neighbourhoods that have unlinked texts.

    `loose` and `settled` are the costs of the bin's unlinked and linked texts. `loose_up_to` is a
    running total including lower bins, and `settled_from` one including higher bins. `next_hub` is
    the new hub for the unlinked texts if they get another iteration.
    """
    costs = texts.groupBy("hub", "grade").agg(
        F.sum(when(_is_unlinked_to_hub(), _text_cost()).otherwise(0)).alias("loose"),
        F.sum(when(~_is_unlinked_to_hub(), _text_cost()).otherwise(0)).alias("settled"),
        F.min(when(_is_unlinked_to_hub(), struct("rarity", "digest"))).alias("typical"),
    )
    hub_window = Window.partitionBy("hub")
    unlinked_cost = F.sum("loose").over(hub_window)
    linked_cost = F.sum("settled").over(hub_window)
    should_iterate = (unlinked_cost > _FEW_BLOCKS * block_features) & (
        linked_cost * _WORTHWHILE_PART >= unlinked_cost
    )
    window_columns = {
        "loose_up_to": F.sum("loose").over(hub_window.orderBy("grade")),
        "settled_from": F.sum("settled").over(hub_window.orderBy(desc("grade"))),
        "loose_blocks": ceil(unlinked_cost / block_features),
        "next_hub": when(should_iterate, F.min("typical").over(hub_window).digest),
    }
    return (
        costs.join(multi_block_hubs, "hub", "left_semi")
        .withColumns(window_columns)
        .filter("loose_blocks > 0")
    )


def _assign_block_pair_tiles(block_features: int) -> Column:
    """Assign each text to block pairs, using its bin's costs from `_compute_bin_costs`.

    Unlinked texts fill blocks in ascending bin order, and linked texts fill further blocks in
    descending order. A text's possible matches in the other group are thus all in that group's
    leading blocks.
    """

    def assign_block(bin_cost_col: str, running_cost_col: str) -> Column:
        offset = col(running_cost_col) - 1 - pmod(xxhash64("digest"), bin_cost_col)
        return floor(offset / block_features)

    def get_leading_blocks(start: Column, cost_col: str) -> Column:
        return _index_range(start, ceil(col(cost_col) / block_features))

    def build_pairs(block: Column, other_blocks: Column) -> Column:
        return transform(other_blocks, lambda other: sort_array(array(block, other)))

    zero = lit(0)
    num_unlinked_blocks = col("loose_blocks")
    peer_blocks = _index_range(zero, when(isnull("next_hub"), num_unlinked_blocks))
    unlinked_args = assign_block("loose", "loose_up_to"), concat(
        peer_blocks, get_leading_blocks(num_unlinked_blocks, "settled_from")
    )
    linked_args = num_unlinked_blocks + assign_block(
        "settled", "settled_from"
    ), get_leading_blocks(zero, "loose_up_to")
    return when(_is_unlinked_to_hub(), build_pairs(*unlinked_args)).otherwise(
        build_pairs(*linked_args)
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Label each connected component in a tile, using the hub's digest if any member has it.

    Texts with the same label are already connected and are not compared. If the tile contains the
    hub, each text is also assigned its bin (`grade`).
    """
    hub = tile["hub"][0].as_py()
    input_labels = tile["label"].to_pylist()
    distinct_labels = list(dict.fromkeys([hub, *input_labels]))
    label_to_id = {label: label_id for label_id, label in enumerate(distinct_labels)}
    label_ids = np.array([label_to_id[label] for label in input_labels])
    vectors = _SparseVectors(tile, threshold)

    # Visit the hub first: it links the most texts, which then need no pairwise comparison.
    unvisited = np.ones(len(label_ids), bool)
    hub_rows = [
        row for row, digest in enumerate(tile["digest"].to_pylist()) if digest == hub
    ]
    for row in [*hub_rows, *range(len(label_ids))]:
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (label_ids != label_ids[row]))
        if len(candidates):
            ids_to_merge = label_ids[[row, *vectors.similar(row, candidates)]]
            label_ids[np.isin(label_ids, ids_to_merge)] = ids_to_merge.min()

    bins = (
        vectors.grades(hub_rows[0], label_ids > 0)
        if hub_rows
        else np.zeros_like(label_ids)
    )
    texts = tile.select(["hub", *_TEXT_COLUMNS])
    output_labels = pa.array(distinct_labels, pa.binary()).take(label_ids)
    return texts.append_column("label", output_labels).append_column(
        "grade", pa.array(bins)
    )


class _SparseVectors:
    """The sparse vectors of a tile, with features reindexed from 0."""

    def __init__(self, tile: pa.Table, threshold: float):
        features, self.weights = np.hstack(
            [unpack_columns(packed.as_py()) for packed in tile["features"]]
        )
        distinct_features, self.features = np.unique(features, return_inverse=True)
        self.sizes = tile["size"].to_numpy()
        self.totals = tile["weight"].to_numpy()
        self.starts = lengths_to_offsets(self.sizes)
        self.shared = tile["shared"].to_numpy()
        self.bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        self.threshold = threshold
        self._dense = np.zeros(len(distinct_features), np.int64)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that share a band with `row` and meet the similarity threshold."""

        def filter_by_jaccard(rows: np.ndarray, overlap: np.ndarray) -> np.ndarray:
            union = self.totals[row] + self.totals[rows] - overlap
            return rows[overlap / union >= self.threshold]

        candidates = filter_by_jaccard(
            candidates, np.minimum(self.shared[candidates], self.shared[row])
        )
        candidates = candidates[(self.bands[candidates] == self.bands[row]).any(axis=1)]
        return (
            filter_by_jaccard(candidates, self._overlaps(row, candidates))
            if len(candidates)
            else candidates
        )

    def grades(self, hub_row: int, is_unlinked: np.ndarray) -> np.ndarray:
        """Assign log-scale bins such that no unlinked text matches a linked text in a lower bin.

        The overlap of two texts is at most one's overlap with the hub plus the other's weight
        outside the hub. The linked text's surplus must therefore cover the unlinked text's deficit.
        """
        hub_overlap = self._overlaps(hub_row, np.arange(len(self.sizes)))
        required_overlap = self.totals * _min_overlap_ratio(self.threshold)
        deficit = required_overlap + required_overlap[hub_row] - hub_overlap
        surplus = (
            self.shared - hub_overlap + required_overlap[hub_row] - required_overlap + 1
        )
        margins = np.maximum(np.where(is_unlinked, deficit, surplus), 1)
        return (_BINS_PER_DOUBLING * np.log2(margins)).astype(np.int64)

    def _overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted intersection of `row` with each candidate."""
        row_slice = slice(self.starts[row], self.starts[row + 1])
        candidate_entries = concat_ranges(
            self.starts[candidates], self.sizes[candidates]
        )
        self._dense[self.features[row_slice]] = self.weights[row_slice]
        min_weights = np.minimum(
            self._dense[self.features[candidate_entries]],
            self.weights[candidate_entries],
        )
        self._dense[self.features[row_slice]] = 0
        return np.add.reduceat(
            min_weights, lengths_to_offsets(self.sizes[candidates])[:-1]
        )
