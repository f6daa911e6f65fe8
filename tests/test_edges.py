"""Edge cases on small hand-made frames, and brute-force checks of jobs without SQL."""

import datetime as dt
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.functions.redaction import redact
from tablescope.functions.shaping import shape_binary, shape_text, shape_value
from tablescope.operators import keys as K
from tablescope.operators import logs as L
from tablescope.operators import references as R
from tablescope.operators import sampling as S
from tablescope.operators.numbering import with_group_positions, with_positions
from tablescope.operators.profile import ColumnNotFoundError, approx_profile, choose_columns, column_refs, profile
from tablescope.operators.ranks import values_at_ranks
from tablescope.plans import profiling
from tablescope.sources.tables import read_tables
from tablescope.streaming import jobs as J

CONSTRAINT_SCHEMA = (
    "catalog_name string, schema_name string, table_name string, column_name string, constraint_type string, "
    "constraint_name string, key_ordinal int, ref_schema_name string, ref_table_name string, "
    "ref_column_name string, is_enforced boolean, constraint_uid bigint"
)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


# --- profiles -----------------------------------------------------------------------


def test_profile_all_null_and_empty(spark):
    nulls = spark.createDataFrame([(None,), (None,), (None,)], "t string")
    p = rows_by(profile({"n": nulls}), "column_name")["t"]
    assert (p.total_rows, p.distinct_count, p.null_count, p.null_percentage) == (3, 0, 3, 100.0)
    assert p.min_length is None and p.top_values == []
    empty = spark.createDataFrame([], "a int, b string")
    e = rows_by(profile({"e": empty}), "column_name")
    assert set(e) == {"a", "b"}
    assert all((r.total_rows, r.distinct_count, r.null_count, r.null_percentage) == (0, 0, 0, 0.0) for r in e.values())


def test_profile_floats_nan_and_signed_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (1.5,), (None,)], "x double")
    p = rows_by(profile({"f": df}), "column_name")["x"]
    assert p.distinct_count == 3  # 0.0 = -0.0, NaN is one value, 1.5
    assert p.min_value == 0.0 and math.isnan(p.max_value) and math.isnan(p.mean_value)
    assert p.null_count == 1


def test_profile_top_values_ties_and_exact_text(spark):
    vals = ["b", "a", "a", "b", "c", " a", "A", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    p = rows_by(profile({"t": df}, top_k=3), "column_name")["s"]
    assert [(x.value, x.frequency) for x in p.top_values] == [("a", 2), ("b", 2), (" a", 1)]
    assert p.distinct_count == 5


def test_profile_time_component(spark):
    midnight = [(dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)), (dt.datetime(2024, 1, 3), dt.date(2024, 1, 5))]
    with_time = midnight + [(dt.datetime(2024, 1, 2, 0, 0, 0, 1), None)]
    schema = "ts timestamp_ntz, d date"
    a = rows_by(profile({"a": spark.createDataFrame(midnight, schema)}), "column_name")
    b = rows_by(profile({"b": spark.createDataFrame(with_time, schema)}), "column_name")
    assert a["ts"].has_time_component is False and b["ts"].has_time_component is True
    assert a["d"].has_time_component is False and a["d"].date_range_days == 4
    late = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59),), (dt.datetime(2024, 1, 2, 0, 1),)], "ts timestamp_ntz")
    assert rows_by(profile({"c": late}), "column_name")["ts"].date_range_days == 1


def test_choose_columns(spark):
    df = spark.createDataFrame([(1, "x", "y")], "id int, first_name string, LastName string")
    assert choose_columns(df, "t", pattern="%name") == ["first_name"]
    assert choose_columns(df, "t", pattern="nothing%") == []
    assert choose_columns(df, "t", names=["LastName", "id"], pattern="%name") == ["LastName", "id"]
    with pytest.raises(ColumnNotFoundError, match="missing"):
        choose_columns(df, "t", names=["missing"])


def test_approx_distinct_within_bound(spark, medium):
    tables = read_tables(spark, medium, ["order_items", "shop_customers", "products"])
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in approx_profile(tables).collect()}
    exact = {(r.table_name, r.column_name): r.distinct_count for r in profile(tables, blocks=frozenset()).collect()}
    for key, est in approx.items():
        assert abs(est - exact[key]) <= max(2, 0.05 * exact[key]), key


def test_catalog_stats_profile_matches_scan(spark, medium):
    got = rows_by(profiling.catalog_stats_profile(spark, medium), "column_name")
    exact = rows_by(profiling.basic_stats(spark, medium), "column_name")
    for name, r in got.items():
        e = exact[name]
        assert (r.total_rows, r.null_count) == (e.total_rows, e.null_count)
        assert abs(r.distinct_count - e.distinct_count) <= max(2, 0.1 * e.distinct_count)


# --- keys ---------------------------------------------------------------------------


def _tables(spark):
    a = spark.createDataFrame(
        [(1, 10, "x", 1.0), (2, 10, "y", -0.0), (3, None, "z", 0.0)], "id bigint, grp int, code string, w double"
    )
    b = spark.createDataFrame([(5, 1, "a"), (6, 2, "b"), (7, 9, "c")], "bid int, a_id bigint, name string")
    cons = spark.createDataFrame(
        [
            ("c", "s", "a", "code", "UNIQUE", "uq_code", 1, None, None, None, False, 1),
            ("c", "s", "b", "bid", "PRIMARY KEY", "pk_b", 1, None, None, None, True, 2),
            ("c", "s", "b", "name", "PRIMARY KEY", "pk_b", 2, None, None, None, True, 3),
            ("c", "s", "b", "a_id", "FOREIGN KEY", "fk_b_a", 1, "s", "a", "id", None, 4),
        ],
        CONSTRAINT_SCHEMA,
    )
    return {"a": a, "b": b}, cons


def test_pk_candidates_order_and_flags(spark):
    tables, cons = _tables(spark)
    got = {(r.table_name, r.column_name): r for r in K.pk_candidates(spark, tables, cons).collect()}
    assert set(got) == {("a", "code"), ("a", "id"), ("b", "bid"), ("b", "name"), ("b", "a_id")}
    assert got[("b", "bid")].candidate_rank == 1 and got[("b", "name")].candidate_rank == 2
    assert got[("b", "bid")].key_column_count == 2
    assert got[("a", "code")].is_non_null is False and got[("a", "code")].candidate_rank == 1
    assert got[("a", "id")].is_constraint_backed is False and got[("a", "id")].candidate_rank == 2
    assert got[("b", "a_id")].constraint_type is None


def test_structural_keys_any_type_and_filters(spark):
    tables, cons = _tables(spark)
    any_type = {(r.table_name, r.column_name) for r in K.structural_key_candidates(spark, tables, cons, []).collect()}
    # w holds 0.0 and -0.0, equal values, so it is no key; grp has a null and a repeat.
    assert any_type == {("a", "id"), ("b", "a_id")}
    strings = {(r.table_name, r.column_name) for r in K.structural_key_candidates(spark, tables, cons, ["string"]).collect()}
    assert strings == set()  # code is declared UNIQUE, name is declared PK


def test_declared_key_check(spark):
    a = spark.createDataFrame([(1, "A@x"), (1, "a@x"), (None, None), (2, None)], "id bigint, email string")
    cons = spark.createDataFrame(
        [
            ("c", "s", "a", "id", "PRIMARY KEY", "pk", 1, None, None, None, True, 1),
            ("c", "s", "a", "email", "UNIQUE", "uq", 1, None, None, None, False, 2),
        ],
        CONSTRAINT_SCHEMA,
    )
    got = rows_by(K.declared_key_check(spark, {"a": a}, cons), "column_name")
    assert (got["id"].null_count, got["id"].repeated_values, got["id"].excess_rows, got["id"].holds) == (1, 1, 1, False)
    assert (got["email"].null_count, got["email"].repeated_values, got["email"].holds) == (2, 0, True)


# --- references ---------------------------------------------------------------------


def test_value_overlap_edges(spark):
    src = spark.createDataFrame([(None,), (None,)], "v bigint")
    tgt = spark.createDataFrame([(1,), (2,)], "v int")
    r = R.value_overlap(src, column_refs("s", src)[0], tgt, column_refs("t", tgt)[0]).first()
    assert (r.source_distinct, r.target_distinct, r.overlap_count, r.overlap_percentage) == (0, 2, None, None)
    full = spark.createDataFrame([(1,), (1,), (2,)], "v bigint")
    r = R.value_overlap(full, column_refs("s", full)[0], tgt, column_refs("t", tgt)[0]).first()
    assert (r.overlap_count, r.overlap_percentage) == (2, 100.0)
    text = spark.createDataFrame([("1",), ("2",)], "v string")
    r = R.value_overlap(text, column_refs("s", text)[0], tgt, column_refs("t", tgt)[0]).first()
    assert (r.source_distinct, r.overlap_count, r.overlap_percentage) == (2, None, None)


def test_fk_candidates_limit_and_overlap(spark):
    tables, cons = _tables(spark)
    tables["c"] = spark.createDataFrame([(1, "q")], "cid bigint, label string")
    out = R.fk_candidates(spark, tables, cons, "b", "a_id", ["a", "c"], pk_candidates_only=False, limit=3)
    rows = sorted(out.collect(), key=lambda r: r.candidate_order)
    assert [(r.target_table, r.target_column) for r in rows] == [("a", "id"), ("a", "grp"), ("a", "code")]
    assert rows[0].total_found == 6 and rows[0].was_limited is True
    ov = R.fk_candidates(spark, tables, cons, "b", "a_id", ["a", "c"], include_overlap=True)
    got = {(r.target_table, r.target_column): r for r in ov.collect()}
    assert got[("a", "id")].overlap_count == 2 and got[("a", "id")].overlap_percentage == pytest.approx(66.67)
    assert got[("a", "code")].overlap_count is None  # text target: not comparable
    with pytest.raises(ColumnNotFoundError):
        R.fk_candidates(spark, tables, cons, "b", "nope", ["a"])


def test_declared_fk_check_counts_orphan_rows(spark):
    tables, cons = _tables(spark)
    tables["b"] = spark.createDataFrame([(5, 1, "a"), (6, 9, "b"), (7, 9, "c"), (8, None, "d")], "bid int, a_id bigint, name string")
    r = R.declared_fk_check(spark, tables, cons).first()
    assert (r.source_rows, r.null_rows, r.source_distinct, r.overlap_count) == (4, 1, 2, 1)
    assert (r.orphan_values, r.orphan_rows, r.holds) == (1, 2, False)


# --- numbering and samples -------------------------------------------------------------


def test_global_and_group_positions_match_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["hot"] * 5 + ["a", "b"]), rnd.random(), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v double, i int").repartition(7)
    got = {r.i: r.position for r in with_positions(df, [F.col("v"), F.col("i")]).collect()}
    order = sorted(data, key=lambda x: (x[1], x[2]))
    assert got == {x[2]: k + 1 for k, x in enumerate(order)}
    grp = {r.i: r.rank_in_group for r in with_group_positions(df, ["g"], [F.col("v"), F.col("i")]).collect()}
    for g in ("hot", "a", "b"):
        members = sorted([x for x in data if x[0] == g], key=lambda x: (x[1], x[2]))
        assert all(grp[x[2]] == k for k, x in enumerate(members))


def test_sample_modulo_brute_force(spark):
    df = spark.createDataFrame([(i * 3, f"r{i}") for i in range(1037)], "k bigint, s string").repartition(5)
    got = [(r.row_number, r.k) for r in S.sample_modulo(df, 100, ["k"]).orderBy("row_number").collect()]
    stride = 1037 // 100
    assert got == [(n, (n - 1) * 3) for n in range(stride, 100 * stride + 1, stride)]
    by_ranks = [(r.row_number, r.k) for r in S.sample_modulo(df, 100, ["k"]).orderBy("row_number").collect()]
    assert by_ranks == got
    small = spark.createDataFrame([(i,) for i in range(7)], "k bigint")
    assert S.sample_modulo(small, 100, ["k"]).count() == 7
    assert S.sample_modulo(small, 100, ["k"]).count() == 7


def test_sample_random_exact_and_repeatable(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(5000)], "k bigint, m int").repartition(6)
    a = {r.k for r in S.sample_random(df, 100, 42, ["k"]).collect()}
    b = {r.k for r in S.sample_random(df, 100, 42, ["k"]).collect()}
    c = {r.k for r in S.sample_random(df, 100, 7, ["k"]).collect()}
    assert len(a) == 100 and a == b and a != c
    with pytest.raises(ValueError):
        S.sample_random(df, 0, 42, ["k"])


def test_sample_tablesample_bounds(spark):
    df = spark.createDataFrame([(i,) for i in range(20000)], "k bigint")
    rows, method = S.sample_tablesample(df, 1000, 3)
    n = rows.count()
    assert method == "tablesample" and 800 <= n <= 1000
    tiny = spark.createDataFrame([(1,), (2,)], "k bigint")
    rows, method = S.sample_tablesample(tiny, 10)
    assert rows.count() == 2


def test_sample_projection_case_insensitive(spark):
    df = spark.createDataFrame([(2, "b@x"), (1, "a@x")], "customer_id bigint, email string")
    out = S.sample_projection(df, ["EMAIL", "Customer_ID"], 5, ["customer_id"], "c")
    assert out.columns == ["email", "customer_id"] and out.first().email == "a@x"
    with pytest.raises(ColumnNotFoundError, match="Phone"):
        S.sample_projection(df, ["Phone"], 5, ["customer_id"], "c")


# --- shaping ------------------------------------------------------------------------


def test_shape_text_and_binary_boundaries(spark):
    df = spark.createDataFrame([("a" * 1000, bytes(3)), ("é" * 1001, bytes(range(32))), (None, bytes(range(33))), ("x", None)],
                               "t string, b binary")
    text, tflag = shape_text(F.col("t"), 1000)
    binv, bflag = shape_binary(F.col("b"))
    rows = df.select(text.alias("t"), tflag.alias("tf"), binv.alias("b"), bflag.alias("bf")).collect()
    assert rows[0].t == "a" * 1000 and rows[0].tf is False
    assert rows[1].t == "é" * 1000 + "... (1001 chars total)" and rows[1].tf is True
    assert rows[2].t is None and rows[2].tf is False
    assert rows[0].b == "<binary: 000000 (3 bytes)>" and rows[0].bf is True
    assert rows[1].b == "<binary: " + bytes(range(32)).hex() + " (32 bytes)>"
    assert rows[2].b == "<binary: " + bytes(range(32)).hex() + "... (33 bytes)>"
    assert rows[3].b is None and rows[3].bf is False


def test_shape_temporal_and_nested(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 5, 6, 7, 8, 9), dt.datetime(2024, 5, 6, 7, 8, 9, 120), ["abcd", None, "ab"], (1.0, None)),
         (None, None, None, None)],
        "a timestamp_ntz, b timestamp_ntz, tags array<string>, dims struct<x:double,y:double>",
    )
    sch = df.schema
    out = df.select(
        *[shape_value(F.col(c), sch[c].dataType, 3)[0].alias(c) for c in df.columns],
        shape_value(F.col("tags"), sch["tags"].dataType, 3)[1].alias("cut"),
    ).collect()
    assert out[0].a == "2024-05-06T07:08:09" and out[0].b == "2024-05-06T07:08:09.000120"
    assert out[0].tags == ["abc... (4 chars total)", None, "ab"] and out[0].cut is True
    assert out[0].dims.x == 1.0 and out[0].dims.y is None
    assert out[1].a is None and out[1].tags is None and out[1].dims is None and out[1].cut is False


# --- text rules -----------------------------------------------------------------------

# Made-up statements, each with the category of every piece.
CLASSIFY_CASES = [
    ("SELECT price FROM products WHERE price > 3", [None]),
    ("SELECT last_update, drop_reason FROM returns", [None]),
    ("WITH big AS (SELECT 7 AS n) SELECT n FROM big", [None]),
    ("UPDATE products SET price = 0", ["dml"]),
    ("ALTER TABLE products ADD note int", ["ddl"]),
    ("REVOKE SELECT ON products FROM guest", ["dcl"]),
    ("SELECT sku INTO copy_of_products FROM products", ["select_into"]),
    ("WITH big AS (SELECT 7 AS n) DELETE/**/FROM products", ["cte_wrapped_write"]),
    ("EXEC refresh_prices", ["stored_procedure"]),
    ("SELECT 'it''s; DELETE' AS t; DROP VIEW v", [None, "ddl"]),
    ("hello there", ["parse_failure"]),
    ("", ["parse_failure"]),
    ("SELECT '" + "x" * 1_000_000 + "' AS long_text", [None]),
]


def test_classify_batch_rows(spark):
    df = spark.createDataFrame([(1, "SELECT 1; DROP TABLE t"), (2, "WITH a AS (SELECT 1) UPDATE t SET x = 1"), (3, None)],
                               "query_id bigint, statement string")
    rows = sorted(L.classify_statements(df).collect(), key=lambda r: (r.query_id, r.statement_index))
    assert [(r.query_id, r.statement_index, r.query_type, r.category, r.batch_allowed) for r in rows] == [
        (1, 0, "select", None, False),
        (1, 1, "other", "ddl", False),
        (2, 0, "update", "cte_wrapped_write", False),
    ]


def test_redaction_rules(spark):
    # Made-up credential text for the test; none of it is real.
    cases = [
        ("login password=hunter2", "[REDACTED - contains password]", "password"),
        ("PWD: abc and token: x", "[REDACTED - contains pwd]", "pwd"),
        ("token refreshed", "token refreshed", None),
        ("monkey: banana", "[REDACTED - contains key]", "key"),
        ("key rotation done", "key rotation done", None),
        ("Api_Key=zzz secret", "[REDACTED - contains secret]", "secret"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(m,) for m, _, _ in cases], "m string")
    text, word = redact(F.col("m"))
    got = [(r.t, r.w) for r in df.select(text.alias("t"), word.alias("w")).collect()]
    assert got == [(t, w) for _, t, w in cases]


# --- latency -------------------------------------------------------------------------


def test_latency_summary_brute_force(spark):
    rnd = random.Random(3)
    data = [("hot", rnd.expovariate(0.01)) for _ in range(2001)] + [("one", 5.0)] + [("two", 1.0), ("two", 4.0)]
    data += [("hot", None)]
    data += [("ties", float(i % 3)) for i in range(12000)] + [("ties", 5.0)]
    df = spark.createDataFrame(data, "tool_name string, duration_ms double").repartition(4)
    by_sort = rows_by(L.latency_summary(df, "tool_name", "duration_ms"), "tool_name")
    by_ranks = rows_by(L.latency_summary(df, "tool_name", "duration_ms"), "tool_name")
    assert by_sort == by_ranks
    got = by_sort
    for tool in ("hot", "one", "two", "ties"):
        v = sorted(x for t, x in data if t == tool and x is not None)
        n = len(v)
        r = got[tool]
        assert r.n == n and r.min_ms == v[0] and r.max_ms == v[-1]
        assert r.median_ms == pytest.approx((v[(n - 1) // 2] + v[n // 2]) / 2)
        assert r.p95_ms == v[min(int(n * 0.95), n - 1)] and r.p99_ms == v[min(int(n * 0.99), n - 1)]
        assert r.stdev_ms == pytest.approx(float(np.std(v, ddof=1)) if n > 1 else 0.0)


def test_approx_percentiles_rank_bounds(spark):
    rnd = random.Random(5)
    data = [("t", "c", rnd.random()) for _ in range(5000)]
    df = spark.createDataFrame(data, "tool_name string, client_name string, duration_ms double")
    r = L.approx_percentiles(df, ["tool_name", "client_name"], "duration_ms").first()
    v = sorted(x for _, _, x in data)
    for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
        rank = v.index(got) + 1
        assert abs(rank - q * len(v)) <= 0.01 * len(v) + 1


# --- durable jobs ------------------------------------------------------------------------


def test_stream_restart_neither_loses_nor_repeats(spark):
    src = tempfile.mkdtemp(prefix="run-")
    job = tempfile.mkdtemp(prefix="run-")
    schema = "log_id bigint, logged_at timestamp_ntz, ingested_at timestamp_ntz, message string"
    # Made-up log lines for the test; the credential text is not real.
    first = [(1, None, None, "password=x"), (1, None, None, "password=x"), (2, None, None, "ok")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "server_log.parquet"))
    out = J.run_to_sink(J.redact_stream(J.read_stream(spark, src, "server_log")), job)
    assert out.count() == 3
    again = J.run_to_sink(J.redact_stream(J.read_stream(spark, src, "server_log")), job)
    assert sorted((r.log_id, r.message) for r in again.collect()) == [
        (1, "[REDACTED - contains password]"), (1, "[REDACTED - contains password]"), (2, "ok")
    ]


def test_profile_all_tables_resumes(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    names = ("shop_orders", "no_such_table", "products")
    first = profiling.profile_all_tables(spark, small, names, output=out)
    assert {r.table_name for r in first.select("table_name").distinct().collect()} == {"shop_orders", "products"}
    status = {(r.table_name, r.status) for r in profiling.profile_status(spark, out).collect()}
    assert ("no_such_table", "failed") in status
    before = sorted(map(tuple, first.select("table_name", "column_name", "distinct_count").collect()))

    def written():
        found = {}
        for root, _, files in os.walk(os.path.join(out, "profiles")):
            for f in files:
                found[os.path.join(root, f)] = os.stat(os.path.join(root, f)).st_mtime_ns
        return found

    files_before = written()
    again = profiling.profile_all_tables(spark, small, names, output=out)
    assert written() == files_before  # finished tables were not written again
    assert sorted(map(tuple, again.select("table_name", "column_name", "distinct_count").collect())) == before
    done_rows = [r for r in profiling.profile_status(spark, out).collect() if r.status == "done"]
    assert sorted(r.table_name for r in done_rows) == ["products", "shop_orders"]  # not profiled again


# --- join-candidate scoring -------------------------------------------------------------


def test_score_join_candidates_matches_rules(spark):
    from tablescope.operators.scoring import score_join_candidates

    # A made-up catalog: two schemas, keys named id and <table>_id, odd type pairs.
    tables = [(1, "c", "s", "customers"), (2, "c", "s", "orders"), (3, "c", "s", "order_items"), (4, "c", "t", "orders")]
    columns = [
        (1, 1, "id", 1, "int", False), (2, 1, "email", 2, "varchar(255)", True),
        (3, 2, "order_id", 1, "bigint", False), (4, 2, "customer_id", 2, "int", True), (5, 2, "CustomerID", 3, "varchar(10)", True),
        (6, 3, "order_item_id", 1, "bigint", False), (7, 3, "order_id", 2, "bigint", False), (8, 3, "orders_id", 3, "int", True),
        (9, 4, "id", 1, "int", False), (10, 4, "customer_id", 2, "int", True),
    ]
    keys = [("c", "s", "customers", "id", "PRIMARY KEY"), ("c", "s", "orders", "order_id", "PRIMARY KEY"),
            ("c", "s", "order_items", "order_item_id", "PRIMARY KEY"), ("c", "t", "orders", "id", "PRIMARY KEY"),
            ("c", "s", "order_items", "orders_id", "UNIQUE")]
    ct = spark.createDataFrame(tables, "table_uid bigint, catalog_name string, schema_name string, table_name string")
    cc = spark.createDataFrame(columns, "column_uid bigint, table_uid bigint, column_name string, ordinal_position int, "
                                        "data_type string, is_nullable boolean")
    kc = spark.createDataFrame(keys, "catalog_name string, schema_name string, table_name string, column_name string, "
                                     "constraint_type string").withColumn("constraint_name", F.concat("table_name", "column_name"))
    got = {(r.schema_name, r.source_table, r.source_column, r.target_table): r.confidence
           for r in score_join_candidates(ct, cc, kc).collect()}
    assert got == {
        ("s", "orders", "customer_id", "customers"): 1.0,  # int to int, by the table's name
        ("s", "order_items", "order_id", "orders"): 1.0,
        ("s", "order_items", "orders_id", "orders"): 0.81,  # int to bigint, and declared unique
        ("t", "orders", "customer_id", "customers"): 0.8,  # the only customers are in schema s
    }  # CustomerID is a text


# --- bounded queries -----------------------------------------------------------------------


def test_bounded_statements(spark):
    from tablescope.operators.bounded import execute_bounded

    spark.createDataFrame([(i, i % 3) for i in range(50)], "k bigint, g int").createOrReplaceTempView("replay_t")
    # A made-up attack: the quotes hide the write from rules that don't know backslash escapes.
    hidden = "WITH x AS (SELECT '\\'' AS c) INSERT INTO replay_t SELECT 1, 1 FROM x -- '"
    assert execute_bounded(spark, hidden, 10).status.startswith("blocked")
    assert execute_bounded(spark, "SELECT reflect('java.lang.System', 'lineSeparator')", 10).status == "blocked: write"
    refused = execute_bounded(spark, "DELETE FROM replay_t", 10)
    assert refused.status == "blocked: dml" and refused.rows.count() == 0
    assert execute_bounded(spark, "SELECT 1; DROP TABLE replay_t", 10).status == "blocked: ddl"
    with pytest.raises(ValueError):
        execute_bounded(spark, "SELECT 1", 0)
    assert execute_bounded(spark, "SELECT * FROM replay_t LIMIT 40", 7).rows.count() == 7


def test_bounded_query_keeps_quoted_comment_markers(spark):
    from tablescope.operators.bounded import execute_bounded

    spark.createDataFrame([("a--b",), ("c",)], "note string").createOrReplaceTempView("notes_t")
    res = execute_bounded(spark, "SELECT note FROM notes_t WHERE note = 'a--b' -- trailing\n/* x */", 10)
    assert [r.note for r in res.rows.collect()] == ["a--b"]


def test_statement_audit_summary_matches_the_audit(spark, small):
    from collections import Counter, defaultdict

    from tablescope.plans import logs as log_jobs

    pieces = L.classify_statements(
        read_tables(spark, small, ["query_log"])["query_log"], keep=("query_id", "submitted_at", "client_name")
    ).collect()
    count = Counter()
    calls = defaultdict(set)
    for p in pieces:
        key = (p.submitted_at.date(), p.client_name, p.category or "allowed")
        count[key] += 1
        calls[key].add(p.query_id)
    got = {(r.day, r.client_name, r.category): (r.pieces, r.calls) for r in log_jobs.statement_audit_summary(spark, small).collect()}
    assert got == {k: (n, len(calls[k])) for k, n in count.items()}
    assert sum(n for n, _ in got.values()) == len(pieces)


def test_structural_keys_sketch_prune_gives_the_exact_answer(spark, medium):
    tables = read_tables(spark, medium, ["shop_customers", "products", "product_reviews"])
    cons = read_tables(spark, medium, ["key_constraints"])["key_constraints"]
    exact = {(r.table_name, r.column_name) for r in K.structural_key_candidates(spark, tables, cons, [], prune=False).collect()}
    pruned = {(r.table_name, r.column_name) for r in K.structural_key_candidates(spark, tables, cons, [], prune="hll").collect()}
    assert pruned == exact


def test_keys_at_ranks_brute_force(spark):
    rnd = random.Random(11)
    keys = rnd.sample(range(-10**12, 10**12), 20000)
    df = spark.createDataFrame([(0, k) for k in keys], "g int, v bigint").repartition(9)
    at = lambda ranks: spark.createDataFrame([(0, r - 1) for r in ranks], "g int, r bigint")
    ordered = sorted(keys)
    ranks = [1, 2, 137, 5000, 19999, 20000] + [200 * i for i in range(1, 100)]
    got = values_at_ranks(df, at(ranks)).collect()
    assert sorted((r.r + 1, r.v) for r in got) == sorted((r, ordered[r - 1]) for r in set(ranks))
    doubles = spark.createDataFrame([(0, k / 7.0) for k in keys[:3000]], "g int, v double")
    dsorted = sorted(k / 7.0 for k in keys[:3000])
    got = values_at_ranks(doubles, at([1, 1500, 3000])).collect()
    assert sorted((r.r + 1, r.v) for r in got) == [(1, dsorted[0]), (1500, dsorted[1499]), (3000, dsorted[2999])]


def test_profile_of_nested_and_binary_columns(spark):
    df = spark.createDataFrame(
        [({"a": 1, "b": 2}, [1.0, -0.0], (1, "x"), b"\x00\x01"),
         ({"b": 2, "a": 1}, [1.0, 0.0], (1, "x"), b"\x00\x01"),
         (None, None, None, None)],
        "m map<string,int>, arr array<double>, st struct<i:int,s:string>, bin binary",
    )
    got = rows_by(profile({"n": df}), "column_name")
    assert {c: (r.category, r.distinct_count, r.null_count) for c, r in got.items()} == {
        "m": ("other", 1, 1), "arr": ("other", 1, 1), "st": ("other", 1, 1), "bin": ("other", 1, 1)
    }


def test_profile_of_a_wide_table_in_chunks(spark, monkeypatch):
    from tablescope.operators import profile as prof

    monkeypatch.setattr(prof, "TYPED_CHUNK_COLUMNS", 3)
    cols = ", ".join(f"c{i} int" for i in range(8))
    df = spark.createDataFrame([tuple(range(r, r + 8)) for r in range(5)] + [tuple([None] * 8)], cols)
    got = rows_by(profile({"w": df}), "column_name")
    assert [got[f"c{i}"].ordinal_position for i in range(8)] == list(range(1, 9))
    assert all((got[f"c{i}"].min_value, got[f"c{i}"].distinct_count, got[f"c{i}"].null_count) == (float(i), 5, 1) for i in range(8))


def test_catalog_stats_profile_of_a_folder_of_files(spark):
    from tablescope.operators.catalog_stats import stats_profile

    folder = tempfile.mkdtemp(prefix="run-")
    data = [(i, float(i % 7), None if i % 5 == 0 else f"t{i % 11}") for i in range(500)]
    spark.createDataFrame(data, "k bigint, x double, s string").repartition(4).write.parquet(os.path.join(folder, "t"))
    df = spark.read.parquet(os.path.join(folder, "t"))
    got = rows_by(stats_profile(spark, df, "folder_table"), "column_name")
    assert got["k"].total_rows == 500 and got["k"].min_value == 0.0 and got["k"].max_value == 499.0
    assert got["s"].null_count == 100 and abs(got["s"].distinct_count - 11) <= 2
    assert {r.stats_source for r in got.values()} == {"catalog"}


# --- argument and existence checks ----------------------------------------------------------


def test_missing_tables_are_named(spark, small):
    from tablescope.plans import catalog as catalog_jobs
    from tablescope.sources.tables import TableNotFoundError

    with pytest.raises(TableNotFoundError, match="no_such_table"):
        profiling.profile_table_columns(spark, small, table="no_such_table")
    with pytest.raises(TableNotFoundError, match="no_such_table"):
        catalog_jobs.describe_table(spark, small, table="no_such_table")


def test_listing_arguments_are_checked(spark, small):
    from tablescope.operators import inventory as I

    tables = read_tables(spark, small, ["catalog_tables", "key_constraints"])
    ct, kc = tables["catalog_tables"], tables["key_constraints"]
    for kwargs in ({"limit": 0}, {"limit": 1001}, {"offset": -1}, {"sort_by": "owner"}, {"sort_order": "up"},
                   {"object_type": "index"}):
        with pytest.raises(ValueError):
            I.list_tables(ct, kc, **kwargs)
    assert I.list_tables(ct, kc, limit=1000, object_type="both").count() <= 1000


def test_sample_and_cap_bounds(spark, small):
    from tablescope.functions.shaping import check_text_limit
    from tablescope.operators.bounded import check_cap

    orders = read_tables(spark, small, ["shop_orders"])["shop_orders"]
    for n in (0, 1001):
        with pytest.raises(ValueError):
            S.sample_top(orders, n, ["order_id"])
    assert S.sample_top(orders, 1000, ["order_id"]).count() == min(1000, orders.count())
    for cap in (0, 10001):
        with pytest.raises(ValueError):
            check_cap(cap)
    for limit in (99, 10001):
        with pytest.raises(ValueError):
            check_text_limit(limit)


def test_shape_map_values_keep_keys(spark):
    df = spark.createDataFrame([({"aaaa1": "xxxxxx", "aaaa2": "y"},), (None,)], "m map<string,string>")
    v, flag = shape_value(F.col("m"), df.schema["m"].dataType, 3)
    rows = df.select(v.alias("m"), flag.alias("cut")).collect()
    assert rows[0].m == {"aaaa1": "xxx... (6 chars total)", "aaaa2": "y"} and rows[0].cut is True
    assert rows[1].m is None and rows[1].cut is False


def test_row_counts_list_unreadable_tables(spark, small):
    from tablescope.operators import inventory as I

    tables = read_tables(spark, small, ["shop_orders"])
    got = {r.table_name: r.row_count for r in I.row_counts(spark, tables, ["gone"]).collect()}
    assert got["gone"] is None and got["shop_orders"] == tables["shop_orders"].count()


def test_capped_query_summary(spark):
    from tablescope.operators.bounded import summary

    spark.createDataFrame([(i,) for i in range(25)], "k int").createOrReplaceTempView("cap_t")
    under = summary(spark, "SELECT * FROM cap_t", 100).first()
    assert (under.rows_returned, under.at_cap, under.rows_available, under.limited) == (25, False, None, False)
    at = summary(spark, "SELECT * FROM cap_t", 10).first()
    assert (at.rows_returned, at.at_cap, at.rows_available, at.limited) == (10, True, 25, True)
    exact = summary(spark, "SELECT * FROM cap_t", 25).first()
    assert (exact.rows_returned, exact.at_cap, exact.rows_available, exact.limited) == (25, True, 25, False)


def test_pigeonhole_prune_gives_the_exact_answer(spark, medium):
    from tablescope.sources.tables import SHOP_TABLES

    tables = read_tables(spark, medium, SHOP_TABLES)
    cons = read_tables(spark, medium, ["key_constraints"])["key_constraints"]
    pruned = {(r.table_name, r.column_name) for r in K.structural_key_candidates(spark, tables, cons, prune=True).collect()}
    exact = {(r.table_name, r.column_name) for r in K.structural_key_candidates(spark, tables, cons, prune=False).collect()}
    assert pruned == exact
    # Made-up table: a unique integer column next to one whose range forces a repeat.
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "u bigint, r int")
    got = {r.column_name for r in K.structural_key_candidates(spark, {"t": df}, cons.limit(0)).collect()}
    assert got == {"u"}
