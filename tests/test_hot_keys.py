from landfall.operators import hot_keys
from landfall.operators.hot_keys import is_hot
from tests.helpers import assert_rows_equal


def skewed(spark):
    key_expr = "CASE WHEN id < 20000 THEN -1 WHEN id < 25000 THEN -2 WHEN id < 60000 THEN id END"
    return spark.range(100_000).selectExpr(f"{key_expr} AS key")


def test_frequent_keys_are_hot_and_null_is_not(spark):
    df = skewed(spark)
    is_hot_key = is_hot(df, "key")
    assert_rows_equal(
        df.filter(is_hot_key).groupBy("key").count(), [(-1, 20_000), (-2, 5_000)]
    )
    assert df.filter(~is_hot_key).count() == 75_000


def test_hot_key_limit_keeps_most_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 1)
    df = skewed(spark)
    assert_rows_equal(df.filter(is_hot(df, "key")).distinct(), [(-1,)])
