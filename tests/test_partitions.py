from threading import Event

from pyspark.sql import DataFrameWriter

from landfall.session import session_settings, run_concurrently
from landfall.sinks.partitions import MAX_CONCURRENT_WRITERS, write_partitioned

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def days(spark, num_days):
    """Return a single-partition DataFrame that cycles through `num_days` day values three times."""
    return spark.range(3 * num_days, numPartitions=1).selectExpr(
        "id", f"int(id % {num_days}) AS day"
    )


def test_writer_limit_stays_set_until_all_concurrent_writes_finish(spark, monkeypatch):
    first_started = Event()
    second_started = Event()
    first_finished = Event()
    observed_limits = []

    def fake_write(self, path):
        (first_started if path == "first" else second_started).set()
        assert (second_started if path == "first" else first_finished).wait(60)
        observed_limits.append(spark.conf.get(MAX_WRITERS_CONF_KEY))

    def run_first_write():
        write_partitioned(days(spark, 1), "first", ["day"])
        first_finished.set()

    def run_second_write():
        assert first_started.wait(60)
        write_partitioned(days(spark, 1), "second", ["day"])

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_write)
    run_concurrently(spark, run_first_write, run_second_write)
    with session_settings(spark, {MAX_WRITERS_CONF_KEY: "7"}):
        run_first_write()
    assert observed_limits == [
        str(MAX_CONCURRENT_WRITERS),
        str(MAX_CONCURRENT_WRITERS),
        "7",
    ]
    assert spark.conf.get(MAX_WRITERS_CONF_KEY, None) is None
