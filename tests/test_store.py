"""Insert-if-absent: the broadcast and the shuffled anti join give the same rows."""

from frictionlens.plans.store import not_stored


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_not_stored_paths_agree(spark):
    stored = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "k string")
    df = spark.createDataFrame([("b", 1), ("c", 2), ("d", 3), ("c", 4), (None, 5)], "k string, v int")
    small = _rows(not_stored(df, stored, "k", max_rows=5))
    assert small == _rows(not_stored(df, stored, "k", max_rows=None))
    assert sorted(r[1] for r in small) == [2, 3, 4, 5]
    assert _rows(not_stored(df, None, "k")) == _rows(df)
