"""Impute missing destination states at the record and aggregate levels.

Many travellers stay in their arrival state or go to the same states as others from their country.
The model therefore scores each state by its training frequency for a record's port and country.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    map_from_entries,
    map_zip_with,
    struct,
    zeroifnull,
)

from landfall.functions.text import to_feature_tokens
from landfall.operators.lookups import count_by, join_lookup
from landfall.session import checkpoint_to_scratch

PREDICTOR_COLUMNS = ["arrival_port", "immigrant_country"]


def with_known_state(df: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add `known_state`: the destination if it is a valid state code, otherwise null."""
    valid_states = state_codes.selectExpr(
        "state_code AS destination_state", "state_code AS known_state"
    )
    return join_lookup(df, valid_states.distinct(), ["destination_state"])


def fit_destination_model(train_df: DataFrame, smoothing: float = 3.0) -> DataFrame:
    """Fit the model as a table of counts (`records`) and scores (`vote`) per feature and state.

    `train_df` must have the predictor columns and `known_state`. The `voter` column holds a feature
    token such as 'arrival_port=NYC'; null values also get a token. A score is a relative frequency
    with `smoothing` added to its denominator to down-weight rare values.
    """
    feature_total = F.sum("records").over(Window.partitionBy("voter"))
    return checkpoint_to_scratch(
        count_by(
            train_df,
            *PREDICTOR_COLUMNS,
            col("known_state").alias("state"),
            name="records",
        )
        .withColumn("voter", explode(to_feature_tokens(PREDICTOR_COLUMNS)))
        .groupBy("voter", "state")
        .agg(F.sum("records").alias("records"))
        .withColumn("vote", col("records") / (feature_total + smoothing))
    )


def predict_destinations(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add `predicted_state`, falling back to the most frequent state if all features are unseen.

    Scores are computed once per combination of port and country, not once per record. Ties are
    broken by the smallest state code.
    """
    # A struct join key makes the join null-safe for port and country.
    df = df.withColumn("voters", struct(*PREDICTOR_COLUMNS))
    # The combinations are small but expensive to score, so Spark would use too few partitions.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    top_states = checkpoint_to_scratch(
        _select_top_states(
            model, df.select("voters").distinct().repartition(num_partitions)
        )
    )
    fallback_state = (
        model.groupBy("state")
        .agg(F.sum("records").alias("records"))
        .selectExpr("min_by(state, struct(-records, state))")
    )
    return (
        join_lookup(df, top_states, ["voters"])
        .withColumn("predicted_state", coalesce("state", fallback_state.scalar()))
        .drop("voters", "state")
    )


def _select_top_states(model: DataFrame, combinations: DataFrame) -> DataFrame:
    """Return the highest-scoring `state`, if any, for each feature combination (`voters`)."""
    # Each score map has at most one entry per valid state.
    feature_scores = model.groupBy("voter").agg(
        map_from_entries(collect_list(struct("state", "vote"))).alias("ballot")
    )
    empty_map = create_map().cast("map<string, double>")
    summed_scores = map_zip_with(
        "tally",
        coalesce("ballot", empty_map),
        lambda _, a, b: zeroifnull(a) + zeroifnull(b),
    )
    scores = combinations.select("voters", "voters.*", empty_map.alias("tally"))
    for name in PREDICTOR_COLUMNS:
        scores = scores.withColumn("voter", to_feature_tokens([name])[0]).join(
            feature_scores, "voter", "left"
        )
        scores = scores.withColumn("tally", summed_scores).drop("ballot")
    sort_keys = "transform(map_entries(tally), entry -> struct(-entry.value, entry.key AS state))"
    return scores.selectExpr("voters", f"array_min({sort_keys}).state AS state")


def balance_origins_and_destinations(
    fact: DataFrame, state_codes: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Return `observed` and `estimated` counts per country and state, imputing invalid destinations.

    Iterative proportional fitting scales the cells to each state's total and then to each
    country's total, `num_iterations` times. The state totals need not be normalized to match the
    sum of the country totals, because scaling by country cancels any constant factor.
    """
    valid_states = state_codes.selectExpr("state_code AS destination_state")
    state_window = Window.partitionBy("destination_state")
    country_window = Window.partitionBy("immigrant_country")
    cells = (
        count_by(fact, "immigrant_country", "destination_state", name="observed")
        .withColumn("country_total", F.sum("observed").over(country_window))
        .join(valid_states, "destination_state", "left_semi")
        .withColumn("state_total", F.sum("observed").over(state_window))
        .filter("immigrant_country IS NOT NULL")
        .withColumn("estimated", col("observed").cast("double"))
    )
    state_scaled = expr("estimated * state_total") / F.sum("estimated").over(
        state_window
    )
    country_scaled = expr("estimated * country_total") / F.sum("estimated").over(
        country_window
    )
    for iteration in range(num_iterations):
        if iteration and iteration % 5 == 0:
            cells = checkpoint_to_scratch(cells)
        cells = cells.withColumn("estimated", state_scaled).withColumn(
            "estimated", country_scaled
        )
    return cells.select(
        "immigrant_country", "destination_state", "observed", "estimated"
    )
