"""Tests for report results on small, hand-verifiable inputs and for their query plans."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from landfall.operators.fact import RECORD_KEY, get_current_admissions, shape_fact
from landfall.operators.lookups import join_lookup
from landfall.plans.rewrites import enrich_arrivals
from landfall.reports import queries, questions, staffing, stays, visitors
from landfall.session import create_literal_df, session_settings
from landfall.star import derive_star
from tests.helpers import (
    FEB,
    JAN,
    assert_rows_equal,
    get_physical_plan,
    make_raw_df,
    make_record,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_fact_df(spark, records):
    return shape_fact(make_raw_df(spark, "arrival_records", records), keep=RECORD_KEY)


def nth_day(day_number: int) -> date:
    return JAN + timedelta(days=day_number - 1)


def make_fact_from_daily_counts(spark, counts: dict[int, int]):
    days = [
        nth_day(day_number)
        for day_number, count in counts.items()
        for _ in range(count)
    ]
    return make_fact_df(
        spark, [make_record(cicid, arrival=day) for cicid, day in enumerate(days)]
    )


def test_top_ports_breaks_ties_by_code_and_skips_unmatched_ports(spark):
    codes = ["ZZZ"] * 5 + ["CCC"] * 3 + ["BBB", "AAA"]
    fact = make_fact_df(
        spark, [make_record(cicid, i94port=code) for cicid, code in enumerate(codes)]
    )
    port_rows = [
        ("BBB", "B", "NO"),
        ("AAA", "A", "NO"),
        ("AAA", None, "NO"),
        ("CCC", "C", "NO"),
    ]
    ports_df = create_literal_df(
        spark, port_rows, "city_code string, city string, state string"
    )
    expected = [("CCC", "C", 3), ("AAA", None, 1), ("AAA", "A", 1)]
    assert questions.top_ports(fact, ports_df, count=3).collect() == expected


@pytest.mark.parametrize(
    ("question", "measure"),
    [
        (queries.city_visitors, "visitors"),
        (queries.top_ports, "visitors"),
        (queries.student_countries, "students"),
        (queries.airline_passengers, "passengers"),
        (queries.student_states, "students"),
        (queries.airport_visitors, "visitors"),
    ],
)
def test_rankings_are_sorted_descending(spark, small, question, measure):
    counts = [row[measure] for row in question(spark, small).collect()]
    assert counts and counts == sorted(counts, reverse=True)


def test_peak_week_spans_seven_calendar_days(spark):
    fact = make_fact_from_daily_counts(spark, {1: 3, 7: 2, 8: 2, 20: 3, 22: 2})
    assert_rows_equal(
        staffing.port_peak_week(fact), [("AAA", 12, nth_day(1), 3, nth_day(7), 5)]
    )


def test_surge_baseline_uses_same_weekday(spark):
    fact = make_fact_from_daily_counts(spark, {1: 9, 8: 2, 22: 1, 28: 50, 29: 6, 30: 2})
    assert_rows_equal(
        staffing.port_day_surges(fact, since=nth_day(29)),
        [("AAA", nth_day(29), 6, 1.5)],
    )


def test_visitors_present_daily_uses_latest_correction(spark):
    records = [
        make_record(1, admnum=1),
        make_record(1, FEB, JAN, stay=4, admnum=1),
        make_record(2, arrival=nth_day(2), stay=0),
        make_record(3, arrival=nth_day(2), stay=1),
        make_record(4, arrival=nth_day(5)),
        make_record(5, arrival=nth_day(70), stay=-1),
    ]
    states_df = make_raw_df(spark, "state_codes", [("NO",), ("NO",), ("SO",)])
    calendar = [nth_day(1), nth_day(2), nth_day(5), nth_day(70)]
    north_counts = [(1, 0, 1), (2, 1, 2), (1, 1, 1), (0, 0, 1)]
    assert_rows_equal(
        stays.visitors_present_daily(make_fact_df(spark, records), states_df),
        [("NO", day, *counts) for day, counts in zip(calendar, north_counts)]
        + [("SO", day, 0, 0, 0) for day in calendar],
    )


def test_open_stays_count_as_at_risk_until_cutoff(spark):
    records = [
        make_record(1, stay=2),
        make_record(2, arrival=nth_day(7)),
        make_record(3, stay=5),
        make_record(4, stay=99),
    ]
    assert_rows_equal(
        stays.stay_survival_curve(
            get_current_admissions(make_fact_df(spark, records)), as_of=nth_day(10)
        ),
        [("Pleasure", 2, 4, 1, 0.75), ("Pleasure", 5, 2, 1, 0.375)],
    )


def test_long_stay_rates_only_include_admissions_older_than_limit(spark):
    records = [
        make_record(1, stay=5),
        make_record(2, stay=6),
        make_record(3),
        make_record(4, stay=50),
    ]
    records += [
        make_record(5, arrival=nth_day(5)),
        make_record(6, admnum=1),
        make_record(7, stay=1, admnum=1),
    ]
    assert_rows_equal(
        stays.long_stay_rates(
            get_current_admissions(make_fact_df(spark, records)),
            nth_day(10),
            limit_days=5,
        ),
        [("Pleasure", 101.0, 5, 1, 2, 0.6)],
    )


def test_admissions_are_partially_deduplicated_before_shuffle(spark, small):
    plan = get_physical_plan(get_current_admissions(derive_star(spark, small)["fact"]))
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning(")


def test_frequent_routes_are_exact_despite_counter_collisions(spark, small):
    fact = derive_star(spark, small)["fact"]
    assert_rows_equal(
        visitors.frequent_routes(fact, counters=700), visitors.frequent_routes(fact)
    )


@pytest.mark.parametrize(
    ("question", "columns", "pushed"),
    [
        (queries.top_ports, "i94port:string", "IsNotNull(i94port)"),
        (
            queries.student_genders,
            "i94visa:double,gender:string",
            "EqualTo(i94visa,3.0)",
        ),
        (
            queries.business_states,
            "i94addr:string,i94visa:double",
            "EqualTo(i94visa,1.0)",
        ),
    ],
)
def test_queries_use_column_pruning_and_predicate_pushdown(
    spark, small, question, columns, pushed
):
    plan = get_physical_plan(question(spark, small))
    assert f"ReadSchema: struct<{columns}>" in plan and pushed in plan


@pytest.mark.parametrize(
    "question", [queries.top_ports, queries.wealth_vs_business_visits]
)
def test_queries_respect_session_broadcast_threshold(spark, small, question):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(question(spark, small))


@pytest.mark.parametrize(
    ("build", "sources"),
    [
        (lambda *args: derive_star(*args)["city"], 2),
        (queries.city_visitors_per_resident, 1),
    ],
    ids=["city dimension", "visitors per resident"],
)
def test_semi_join_drops_cities_without_port_directly_after_scan(
    spark, small, build, sources
):
    semi_join_scan_pattern = (
        r"LeftSemi BuildRight.*\n(?:.*(?:Project|Filter).*\n)*.*Scan parquet"
    )
    assert (
        len(re.findall(semi_join_scan_pattern, get_physical_plan(build(spark, small))))
        == sources
    )


def test_broadcast_and_salted_lookups_return_same_rows(spark, awkward):
    broadcast_df = enrich_arrivals(derive_star(spark, awkward))
    assert (
        len(re.findall(r"\) BroadcastHashJoin", get_physical_plan(broadcast_df))) == 4
    )
    expected = broadcast_df.collect()
    with session_settings(spark, NO_BROADCAST_CONF):
        salted_df = enrich_arrivals(derive_star(spark, awkward))
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert_rows_equal(salted_df, expected)


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(3200, numPartitions=32).selectExpr(
        "IF(id % 10 = 0, id, 0) AS code"
    )
    lookup_df = spark.range(5).selectExpr("id AS code", "-id AS name")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        partition_counts_df = (
            join_lookup(skewed_df, lookup_df, ["code"])
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 1000
