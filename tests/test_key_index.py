"""Inserts of many keys into a table that is stored run by run. The keys are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from frictionlens.plans import key_index
from frictionlens.plans.store import RUN, Store


def keys(spark, first, last, run):
    return spark.range(first, last).select(F.concat(F.lit("email:"), "id").alias("record_id"), F.lit(run).alias(RUN))


def test_large_writes_add_only_new_keys_and_read_only_runs_that_may_hold_them(spark):
    store = Store.fresh(spark, "key-index")
    add = lambda df: store.append_new("records", df, "record_id", RUN, max_rows=df.count())
    count = lambda run: store.run_rows("records", run).count()
    add(keys(spark, 0, 150_000, "a"))
    add(keys(spark, 150_000, 150_010, "b"))  # a small write makes no filters
    assert store.read("records_filters") is None

    asked = lambda df: {r.run_id for r in key_index.maybe_stored(store, "records", df, "record_id").select("run_id").distinct().collect()}
    assert asked(keys(spark, 150_005, 150_006, "c")) == {"b"}
    add(keys(spark, 150_005, 300_000, "c"))
    assert (count("a"), count("b"), count("c")) == (150_000, 10, 149_990)

    # Rows added to a run that has filters already are found as well.
    add(keys(spark, 300_000, 300_100, "b"))
    add(keys(spark, 299_950, 420_000, "d"))
    assert (count("b"), count("d")) == (110, 119_900)
    stored = store.read("records")
    assert stored.count() == stored.select("record_id").distinct().count() == 420_000

    add(keys(spark, 0, 420_000, "e"))
    assert "e" not in store.runs("records")


def test_rows_without_a_key_are_kept_and_an_unknown_size_works(spark):
    store = Store.fresh(spark, "key-index")
    rows = lambda run: spark.createDataFrame([(None, run), ("x", run), ("é", run)], f"record_id string, {RUN} string")
    store.append_new("records", rows("a"), "record_id", RUN)
    store.append_new("records", rows("b"), "record_id", RUN)
    assert [tuple(r) for r in store.run_rows("records", "b").collect()] == [(None,)]


def test_a_filter_holds_its_keys_and_hardly_any_other():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-2**63, 2**63 - 1, 200_000)
    for size in (1, 3, 100_000):
        bits = key_index.bloom_filter(hashes[:size])
        assert (key_index.known(bits, hashes[:size]) == hashes[:size]).all()
        assert len(key_index.known(bits, hashes[100_000:])) <= 5
