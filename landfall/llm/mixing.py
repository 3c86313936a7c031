"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with as many full copies of the source as fit. For the
remainder, each document gets an inclusion probability proportional to its priority. Documents with
probability 1 always get an extra copy. The others are ranked by the odds of a uniform random number
divided by their inclusion odds, and selected in that order until the target word count is reached.

The plan reduces to a few parameters per source, which apply without shuffling the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from landfall.llm.frames import (
    document_key,
    passes,
    text_column,
    with_exclusive_prefix_sums,
)
from landfall.session import CheckpointFn, checkpoint_to_scratch


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    # Count separators, since regexp_count would build a list of all words on the heap.
    padded = concat(lit(" "), text_column(), lit(" "))
    normalized = regexp_replace(
        padded, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )
    num_words = (
        octet_length(normalized) - octet_length(replace(normalized, lit(" "))) - 1
    )
    return coalesce(num_words, lit(0)).cast("long")


def rotating_weights(documents: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ..., `period`, 1, 2, ... to sources in code point order, nulls last."""
    sources = documents.select(_source_key()).distinct()
    with passes(documents.sparkSession) as keep:
        indexed_sources = with_exclusive_prefix_sums(
            sources, ["origin"], {"place": lit(1)}, keep
        )
        weight = (col("place") % period + 1).alias("weight")
        return checkpoint_to_scratch(indexed_sources.select("origin.source", weight))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, text, source) row to include in the mix.

    The mix contains `budget` times the input word count, allocated by `weights` (source, weight).
    Each source is capped at `max_copies` times its own word count, and the excess is redistributed
    by weight. A source's sampled word count is within half a document of its target.
    `priority` is a positive number per document, such as a quality score. It defaults to the bit
    length of the word count, which slightly favours longer texts.

    The output columns are doc_id, source, `size` (words), `source_size`, the source's `target`,
    `copies` and `taken` (copies * size). The same seed gives the same mix on any partitioning.

    Null is treated as a separate source. Sources without a positive weight get no copies, and
    multiple weights for a source are summed. Documents with no words or no positive priority get
    only their source's full copies. Rows with the same doc_id and text all count and are sampled
    together. Other columns are ignored. Texts are never split, and empty input produces no rows.
    """
    full_plan = _build_mix_plan(
        documents, weights, budget, max_copies, priority, seed, with_rows=False
    )
    plan = full_plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, as many times as `plan_mix` specifies."""
    plan = _build_mix_plan(
        documents, weights, budget, max_copies, priority, seed, with_rows=True
    )
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _source_key() -> Column:
    """Build `origin`, a null-safe join key for the source that sorts nulls last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "origin"
    )


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    priority: Column | None,
    seed: int,
    with_rows: bool,
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    # Map 52 hash bits to a uniform value in the open interval (0, 1).
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), document_key()), 12) + 0.5
    ) / 2**52
    rows = documents.select(
        struct("*").alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        _source_key(),
        word_count().alias("size"),
        uniform.alias("uniform"),
        (lit(None) if priority is None else priority).cast("double").alias("priority"),
    )
    if priority is None:
        rows = rows.withColumn("priority", length(F.bin("size")).cast("double"))

    doc_stats = checkpoint_to_scratch(rows.drop("row"))
    with passes(documents.sparkSession) as keep:
        sources = keep(
            _compute_source_targets(doc_stats, weights, budget, max_copies, keep)
        )
        sources = keep(_with_inclusion_level(sources, doc_stats, keep))
        sources = checkpoint_to_scratch(_with_cutoff(sources, doc_stats, keep))
    is_sampled = coalesce(
        _is_eligible() & (_pareto_rank() <= col("cutoff")), lit(False)
    )
    copies = (col("whole_copies") + is_sampled.cast("int")).cast("int")
    return (
        (rows if with_rows else doc_stats)
        .join(sources, "origin")
        .withColumn("copies", copies)
    )


def _is_eligible() -> Column:
    return (col("size") > 0) & (col("priority") > 0) & (col("priority") < float("inf"))


def _pareto_rank() -> Column:
    """Return random odds / inclusion odds: 0 at inclusion probability 1, null at probability 0."""
    probability = least(lit(1.0), col("level") * col("priority"))
    uniform = col("uniform")
    return try_divide(uniform * (1 - probability), (1 - uniform) * probability)


def _compute_source_targets(
    doc_stats: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    keep: CheckpointFn,
) -> DataFrame:
    """Compute each source's size, target, full copies and remaining words to sample (`rest`)."""
    weights = weights.select(
        _source_key(), col("weight").cast("double").alias("weight")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("origin")
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    cap = col("source_size") * max_copies
    sources = keep(
        sizes.join(weights, "origin", "left").withColumns({"cap": cap, "mix": lit(0)})
    )

    total_budget = sources.groupBy("mix").agg(
        (F.sum("source_size") * budget).alias("amount")
    )
    solution = _solve_water_filling(
        sources.filter("weight > 0"), total_budget, "mix", keep
    ).first()
    allocation = coalesce(
        col("weight") * (solution.level if solution else 0.0), lit(0.0)
    )
    targets = sources.select(
        "origin", "source_size", least(cap, allocation).alias("target")
    )
    # Add an epsilon so that floating-point error cannot drop a full copy.
    whole_copies = coalesce(floor(try_divide("target", "source_size") + 1e-12), lit(0))
    remainder = greatest(col("target") - whole_copies * col("source_size"), lit(0.0))
    return targets.withColumns({"whole_copies": whole_copies, "rest": remainder})


def _with_inclusion_level(
    sources: DataFrame, doc_stats: DataFrame, keep: CheckpointFn
) -> DataFrame:
    """Add the `level` at which sampling at min(1, level * priority) averages `rest` words."""
    eligible = doc_stats.filter(_is_eligible())
    word_counts = eligible.groupBy("origin", "priority").agg(F.sum("size").alias("cap"))
    buckets = word_counts.withColumn("weight", col("cap") * col("priority"))
    budgets = sources.select("origin", col("rest").alias("amount"))
    levels = _solve_water_filling(buckets, budgets, "origin", keep)
    return sources.join(levels, "origin", "left").fillna(0.0, ["level"])


def _with_cutoff(
    sources: DataFrame, doc_stats: DataFrame, keep: CheckpointFn
) -> DataFrame:
    """Add `cutoff`, the highest Pareto rank that still brings each source closer to its target."""
    ranked = (
        doc_stats.filter(_is_eligible())
        .join(sources.filter("rest > 0"), "origin")
        .groupBy("origin", "rest", _pareto_rank().alias("rank"))
        .agg(F.sum("size").alias("words"))
    )
    cumulative = with_exclusive_prefix_sums(
        ranked, ["rank"], {"before": "words"}, keep, within=["origin"]
    )
    selected = cumulative.filter("before + words / 2 <= rest")
    cutoffs = selected.groupBy("origin").agg(F.max("rank").alias("cutoff"))
    return sources.join(cutoffs, "origin", "left")


def _solve_water_filling(
    buckets: DataFrame, budgets: DataFrame, group_col: str, keep: CheckpointFn
) -> DataFrame:
    """Find each group's `level` at which min(cap, level * weight) sums to `amount` over buckets.

    Buckets saturate in order of cap / weight. Assuming the first k are saturated gives a lower
    bound on the level for each k. The bound is exact for the true k, so the maximum is the solution.
    """
    buckets = buckets.withColumn("full_at", col("cap") / col("weight"))
    sum_columns = {"caps_before": "cap", "weight_before": "weight"}
    cumulative = with_exclusive_prefix_sums(
        buckets, ["full_at"], sum_columns, keep, within=[group_col]
    )
    totals = (
        buckets.groupBy(group_col)
        .agg(F.sum("weight").alias("all_weight"))
        .join(budgets, group_col)
    )
    level = expr("try_divide(amount - caps_before, all_weight - weight_before)")
    return (
        cumulative.join(keep(totals), group_col)
        .groupBy(group_col)
        .agg(F.max(level).alias("level"))
    )
