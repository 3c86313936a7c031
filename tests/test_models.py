from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, lit, log1p, mode

from landfall.functions.dates import EPOCH
from landfall.models import destinations, forecast, markets, queries, stays
from landfall.models.queries import TRAIN_BEFORE
from landfall.operators.fact import RECORD_KEY, shape_fact
from landfall.session import create_literal_df
from landfall.star import derive_star
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    JAN,
    assert_rows_equal,
    make_raw_df,
    make_record,
    measure_shuffle,
    write_tables,
)

DECEMBER = date(2017, 12, 1)


@pytest.fixture(scope="module")
def medium(sample_data) -> str:
    return str(sample_data / "sf0.01")


def test_stay_model_beats_median_baseline_on_holdout(spark, medium):
    fact = derive_star(spark, medium)["fact"].filter(col("arrival_date") < TRAIN_BEFORE)
    stay_days = datediff("departure_date", "arrival_date")
    median = fact.filter(stay_days >= 0).select(F.median(stay_days)).first()[0]

    def mean_abs_log_error(prediction):
        return avg(F.abs(log1p(prediction) - log1p("stay_days")))

    holdout_df = queries.stay_length_model(spark, medium).filter("stay_days >= 0")
    model_error, baseline_error = holdout_df.select(
        mean_abs_log_error("predicted_days"), mean_abs_log_error(lit(median))
    ).first()
    assert model_error < 0.65 * baseline_error


def test_stay_model_can_be_reloaded_and_handles_unseen_codes(spark, tmp_path):
    schema = ", ".join(f"{name} string" for name in stays.FEATURES) + ", stay_days int"
    train_rows = [("2", "B2", "1", "7", 9)] * 5
    train_rows += [("3", "F1", "1", "7", 99), ("3", "F1", "1", "7", -4)]
    stays.fit_stay_model(create_literal_df(spark, train_rows, schema)).save(
        str(tmp_path / "model")
    )

    test_df = create_literal_df(
        spark, [train_rows[0], train_rows[-1], ("9", "new"), ()], schema
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    predictions = stays.predict_stays(model, test_df).collect()
    tourist, student, *unseen = (row.predicted_days for row in predictions)
    assert (tourist, student) == pytest.approx((9, 99), rel=0.01)
    assert all(9 < days < 99 for days in unseen)


def test_high_cardinality_feature_gets_one_coefficient_per_value(spark):
    train_df = spark.range(55_000).selectExpr(
        *(
            f"'same' AS {name}"
            for name in stays.FEATURES
            if name != "visa_classification"
        ),
        "IF(id < 5000, string(id), 'common') AS visa_classification",
        "IF(id < 5000, 3, 200) AS stay_days",
    )
    model = stays.fit_stay_model(train_df)
    assert len(model.stages[1].coefficients) == 5001 + 3
    test_df = train_df.filter("visa_classification IN ('17', 'common')").distinct()
    for row in stays.predict_stays(model, test_df).collect():
        assert row.predicted_days == pytest.approx(row.stay_days, rel=0.05)


def test_destination_model_beats_per_port_mode_baseline(spark, medium):
    fact = derive_star(spark, medium)["fact"]
    train_df = fact.filter(col("arrival_date") < TRAIN_BEFORE)
    baseline_df = train_df.groupBy("arrival_port").agg(
        mode("destination_state").alias("usual")
    )
    eval_df = (
        queries.destination_state_model(spark, medium)
        .join(fact.select(*RECORD_KEY, "arrival_port").distinct(), RECORD_KEY)
        .join(baseline_df, "arrival_port", "left")
    )
    correct_count_exprs = (
        "count_if(predicted_state = known_state)",
        "count_if(usual = known_state)",
    )
    model_correct, baseline_correct = eval_df.selectExpr(*correct_count_exprs).first()
    assert model_correct > 1.25 * baseline_correct


def test_destination_model_uses_port_and_country_with_majority_class_fallback(spark):
    schema = "arrival_port string, immigrant_country double, known_state string"
    train_rows = [("AAA", 1, "NO")] * 6 + [("BBB", 2, "SO")] * 5 + [(None, 3, "EA")]
    model = destinations.fit_destination_model(
        create_literal_df(spark, train_rows, schema)
    )
    test_rows = [("BBB", 9, "SO"), ("new", 2, "SO"), (None, None, "EA")]
    test_rows += [("BBB", 3, "SO"), ("new", 9, "NO")]
    predictions_df = destinations.predict_destinations(
        model, create_literal_df(spark, test_rows, schema)
    )
    assert_rows_equal(predictions_df, [(*row, row[2]) for row in test_rows])


@pytest.mark.parametrize(
    ("query", "first_day", "answer", "prediction"),
    [
        (queries.stay_length_model, TRAIN_BEFORE, {"depdate": 30000}, "predicted_days"),
        (
            queries.destination_state_model,
            TRAIN_BEFORE,
            {"i94addr": "WE"},
            "predicted_state",
        ),
        (queries.port_arrivals_forecast, DECEMBER, {"i94port": "BBB"}, "forecast"),
    ],
)
def test_predictions_are_complete_and_free_of_target_leakage(
    spark, awkward, tmp_path, query, first_day, answer, prediction
):
    tables = generate_edge_case_tables(seed=1)
    tables["arrival_records"] = [
        row | answer if (row["arrdate"] or 0) >= (first_day - EPOCH).days else row
        for row in tables["arrival_records"]
    ]
    original_df = query(spark, awkward)
    altered_df = query(spark, write_tables(tmp_path, **tables))
    columns = [*original_df.columns[:2], prediction]
    rows = original_df.select(columns).collect()

    assert rows and len({row[:2] for row in rows}) == len(rows)
    assert all(isinstance(row[2], str) or 0 <= row[2] < float("inf") for row in rows)
    assert_rows_equal(altered_df.select(columns), rows)


def test_models_handle_empty_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path, arrival_records=[make_record(1, DECEMBER)], state_codes=[("NO",)]
    )
    assert_rows_equal(
        queries.stay_length_model(spark, source), [(DECEMBER, 1, None, 0.0)]
    )
    assert_rows_equal(
        queries.destination_state_model(spark, source), [(DECEMBER, 1, "NO", None)]
    )
    assert_rows_equal(queries.port_arrivals_forecast(spark, source), [])


def test_forecast_beats_per_port_daily_mean_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    fact = derive_star(spark, data_dir)["fact"]
    history_df = fact.filter(col("arrival_date").between(JAN, date(2017, 11, 30)))
    eval_df = queries.port_arrivals_forecast(spark, data_dir).join(
        history_df.groupBy("arrival_port").count(), "arrival_port"
    )
    error_exprs = ("sum(abs(forecast - actual))", "sum(abs(count / 700 - actual))")
    model_error, baseline_error = eval_df.selectExpr(*error_exprs).first()
    assert model_error < 0.8 * baseline_error


@pytest.mark.parametrize(
    ("start", "growth"),
    [(JAN, 1.1), (date(2017, 10, 6), 1.0)],
    ids=["two years", "eight weeks"],
)
def test_forecast_recovers_weekday_effects_seasonality_and_trend(spark, start, growth):
    def expected_visitors(day: date) -> int:
        seasonal_factor = 2 if day.month == 12 and start == JAN else 1
        return round(
            1000
            * (1 + day.weekday())
            * seasonal_factor
            * growth ** ((day - JAN).days / 364)
        )

    days = [start + timedelta(days=offset) for offset in range((DECEMBER - start).days)]
    history = [("AAA", day, expected_visitors(day)) for day in days]
    schema = "arrival_port string, arrival_date date, visitors long"
    daily_counts_df = create_literal_df(spark, history, schema)
    rows = forecast.forecast_month(daily_counts_df, start, DECEMBER).collect()

    assert len(rows) == 31
    assert all(
        row.forecast == pytest.approx(expected_visitors(row.arrival_date), rel=0.05)
        for row in rows
    )


def test_forecast_preserves_yearly_peak_unless_clipping_is_enabled(spark):
    days = [JAN + timedelta(days=offset) for offset in range((DECEMBER - JAN).days)]
    history = [("AAA", day, 10**6 if day == date(2016, 12, 6) else 100) for day in days]
    history = create_literal_df(
        spark, history, "arrival_port string, arrival_date date, visitors long"
    )
    unclipped_df = forecast.forecast_month(history, JAN, DECEMBER)
    assert sum(row.forecast for row in unclipped_df.collect()) > 0.8 * 10**6
    clipped_df = forecast.forecast_month(history, JAN, DECEMBER, clip_factor=5)
    assert all(100 <= row.forecast <= 120 for row in clipped_df.collect())


def assert_converged(countries: list, num_segments: int) -> None:
    """Assert that no segment is empty and each point is assigned to its nearest centroid."""
    points = np.array([row[2:5] for row in countries])
    labels = np.array([row.segment for row in countries])
    assert set(labels) == set(range(num_segments))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(num_segments)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.all(
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-9
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_country_segmentation_converges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    countries = queries.origin_country_segments(spark, data_dir).collect()
    valid_visa_df = derive_star(spark, data_dir)["fact"].filter(
        "visa_type IN (1, 2, 3)"
    )
    expected = (
        valid_visa_df.filter("immigrant_country IS NOT NULL")
        .groupBy("immigrant_country")
        .agg(count("*"), *(expr(f"avg(int(visa_type = {code}))") for code in (1, 2, 3)))
    )
    assert_rows_equal([row[:5] for row in countries], expected)
    assert_converged(countries, 5)


@pytest.mark.parametrize("mixes", [[[1], [1]], [[1], [1], [2], [1, 3]]])
def test_segment_count_is_capped_at_number_of_distinct_visa_mixes(spark, mixes):
    records = [
        make_record(1, i94res=code, i94visa=visa)
        for code, mix in enumerate(mixes)
        for visa in mix
    ]
    fact = shape_fact(make_raw_df(spark, "arrival_records", records))
    assert_converged(markets.segment_origin_countries(fact).collect(), len(mixes) - 1)


def test_regression_recovers_elasticities_and_returns_null_for_collinear_features(
    spark,
):
    gdp_by_state = {"A": (1, 1), "B": (2, 1), "C": (1, 4), "D": (3, 9), "E": (2, 4)}
    visits = [(2, code) for code in "ADDE"]
    for code, (gdp, gdp_per_capita) in gdp_by_state.items():
        visits += [(1, code)] * (gdp**2 * int(gdp_per_capita**0.5))
    records = [make_record(1, i94visa=visa, i94addr=code) for visa, code in visits]
    states_df = create_literal_df(
        spark,
        [(code, *gdp_values) for code, gdp_values in gdp_by_state.items()],
        "state_code string, gdp int, gdp_per_capita int",
    )
    fact = shape_fact(make_raw_df(spark, "arrival_records", records))
    null_fit = [None] * 4
    assert_rows_equal(
        markets.fit_state_demand_regression(fact, states_df),
        [
            ("Business", 5, 0.0, 2.0, 0.5, 1.0),
            ("Pleasure", 3, *null_fit),
            ("Student", 0, *null_fit),
        ],
    )


def test_infrequent_values_are_pruned_before_building_antecedents(spark):
    fact = spark.range(2000).selectExpr(
        "double(id % 701) AS immigrant_country",
        "string(id % 709) AS airline",
        "string(id % 719) AS arrival_port",
        "'B2' AS visa_classification",
        "'NO' AS destination_state",
    )
    assert_rows_equal(
        markets.mine_travel_pattern_rules(fact),
        [(None, None, None, "B2", "NO", 2000, 1, 1)],
    )
    assert measure_shuffle(lambda: markets.mine_travel_pattern_rules(fact)) < 4 * 2000


def test_confidence_and_lift_include_infrequent_null_and_duplicate_records(spark):
    trips = (
        [(0.0, None, "NO")] * 3 + [(-0.0, "AAA", "NO")] * 3 + [(0.0, "BBB", "SO")] * 2
    )
    trips += [(None, None, "SO")] * 8 + [(0.0, "AAA", None)] * 5
    rows = [
        make_record(1, i94res=origin, i94port=port, i94addr=state)
        for origin, port, state in trips
    ]
    fact = shape_fact(make_raw_df(spark, "arrival_records", rows))
    assert_rows_equal(
        markets.mine_travel_pattern_rules(fact),
        [(0.0, None, None, None, "NO", 6, 0.75, 2.0)],
    )
    assert_rows_equal(markets.mine_travel_pattern_rules(fact.limit(0)), [])
