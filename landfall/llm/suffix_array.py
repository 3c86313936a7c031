"""Build a generalized suffix array over many sequences using distributed prefix doubling.

If ranks order the suffixes by their first h symbols, then the pairs of ranks at offsets i and i + h
order them by their first 2h (Manber and Myers, "Suffix Arrays", 1993). One sort can perform several
doublings at once. Two doublings, using four ranks, move the least data (Dementiev et al.,
"Better External Memory Suffix Array Construction", 2008).

Only distinct keys are sorted, so a prefix shared by many suffixes is a single row in the sort.
Each round is checkpointed, and together the rounds give the longest common prefix (LCP) of any two
suffixes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    zip_with,
)

from landfall.llm.frames import with_exclusive_prefix_sums
from landfall.session import CheckpointFn

_SUFFIX_KEYS = ["sequence", "offset"]


def build_suffix_array(
    symbols: DataFrame, keep: CheckpointFn, doublings: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Sort the suffixes of sequences given as rows of (sequence, offset, symbol).

    Offsets must be zero-based and contiguous, and suffixes never cross sequence boundaries. Each
    round doubles the prefix length `doublings` times, until it covers the longest sequence. Returns:

    * every suffix as (sequence, offset, rank). Ranks are zero-based in lexicographic order, and
      equal suffixes have the same rank;
    * every rank with its `lcp`, the length of its longest common prefix with the previous rank.
    """
    key_width = 2**doublings
    max_length = (symbols.select(F.max("offset")).first()[0] or 0) + 1
    rounds = {
        1: keep(
            _with_sort_keys(symbols.withColumnRenamed("symbol", "rank"), 1, key_width)
        )
    }
    while (prefix_length := max(rounds) * key_width) < max_length:
        keyed = rounds[max(rounds)]
        sorted_keys = keyed.select("key").distinct().orderBy("key")
        ranked = keyed.join(
            sorted_keys.withColumn("rank", monotonically_increasing_id()), "key"
        )
        rounds[prefix_length] = keep(_with_sort_keys(ranked, prefix_length, key_width))

    keyed = rounds.pop(step := max(rounds))
    representatives = keyed.groupBy("key").agg(
        F.min(struct(*_SUFFIX_KEYS)).alias("example")
    )
    ranks = keep(
        with_exclusive_prefix_sums(representatives, ["key"], {"rank": lit(1)}, keep)
    )
    suffixes = keyed.join(ranks, "key").select(*_SUFFIX_KEYS, "rank")
    return suffixes, _compute_common_prefixes(ranks, step, rounds)


def _with_sort_keys(ranked: DataFrame, step: int, key_width: int) -> DataFrame:
    """Build each suffix's sort `key`: `key_width` ranks spaced `step` apart, null past its end."""
    window = Window.partitionBy("sequence").orderBy("offset")
    key = array(
        "rank", *(lead("rank", step * i).over(window) for i in range(1, key_width))
    )
    return ranked.select(*_SUFFIX_KEYS, key.alias("key"))


def _compute_common_prefixes(
    ranks: DataFrame, step: int, earlier_rounds: dict[int, DataFrame]
) -> DataFrame:
    """Compute each rank's LCP with the previous rank, comparing keys from coarsest to finest."""

    def extend_lcp(pairs: DataFrame, step: int) -> DataFrame:
        is_equal = zip_with(
            "own_key", "other_key", lambda left, right: left.eqNullSafe(right)
        )
        num_matched = coalesce(array_position(is_equal, False) - 1, lit(0)).cast("int")
        return pairs.select(
            "rank", "own", "other", (col("lcp") + num_matched * step).alias("lcp")
        )

    previous_ranks = ranks.selectExpr(
        "rank + 1 AS rank", "example AS other", "key AS other_key"
    )
    pairs = ranks.selectExpr("rank", "example AS own", "key AS own_key", "0 AS lcp")
    pairs = extend_lcp(pairs.join(previous_ranks, "rank", "left"), step)
    for step, keyed in reversed(earlier_rounds.items()):
        for side in ("own", "other"):
            lcp_end = col(side).sequence, col(side).offset + col("lcp")
            key_lookup = keyed.withColumnRenamed("key", f"{side}_key")
            pairs = pairs.withColumns(dict(zip(_SUFFIX_KEYS, lcp_end))).join(
                key_lookup, _SUFFIX_KEYS, "left"
            )
        pairs = extend_lcp(pairs, step)
    return pairs.select("rank", "lcp")
