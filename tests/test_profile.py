"""Profiles of texts and neighbouring values, counted exactly in short forms."""

import datetime

from tablescope.operators.profile import column_refs, distinct_counts, profile


def test_long_texts_and_neighbouring_values_count_exactly(spark):
    """Texts that differ only late, or only in length, and values around every kind of word border."""
    start = "x" * 200
    texts = [start + "a"] * 3 + [start + "b"] * 3 + [start] * 2 + ["x" * 96] * 2 + ["x" * 95, "é" * 120, "é" * 120, None, ""]
    base = datetime.datetime(1969, 12, 31, 23, 59, 59)
    rows = [
        (t, k - 7, base + datetime.timedelta(seconds=k // 2, microseconds=k % 3), datetime.date(1969, 12, 25) + datetime.timedelta(days=k), k % 2 == 0, [-(2**63), 2**63 - 1, 0][k % 3])
        for k, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "t string, i int, s timestamp_ntz, d date, b boolean, l long")
    got = {r.column_name: r for r in profile({"x": df}, top_k=3).collect()}
    assert {c: got[c].distinct_count for c in df.columns} == {c: len({r[k] for r in rows} - {None}) for k, c in enumerate(df.columns)}
    assert [tuple(v) for v in got["t"].top_values] == [(start + "a", 3), (start + "b", 3), ("x" * 96, 2)]
    assert {c: got[c].distinct_count for c in "sd"} == {r.column_name: r.distinct_count for r in distinct_counts({"x": df}, column_refs("x", df, ["s", "d"])).collect()}
