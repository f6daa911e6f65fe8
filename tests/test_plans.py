"""Plan shapes the jobs are designed for: checked on the executed physical plans."""

import os

import pytest

from tablescope.operators import profile as P
from tablescope.operators import sampling as S
from tablescope.plans import catalog, keys, logs, profiling, queries, references, sampling
from tablescope.sources.tables import read_tables


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_has_no_expand_and_limits_top_values_before_the_shuffle(spark, small):
    tables = read_tables(spark, small, ["shop_orders", "shop_customers"])
    plan = executed(P.profile(tables))
    assert "Expand" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # The text frequency table feeds both the distinct counts and the top values.
    assert "ReusedExchange" in plan


def test_samples_are_top_n_not_sorts(spark, small):
    orders = read_tables(spark, small, ["shop_orders"])["shop_orders"]
    for df in (S.sample_top(orders, 5, ["order_id"]), S.sample_random(orders, 100, 42, ["order_id"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan


def test_evenly_spaced_sample_never_numbers_rows_in_one_window(spark, small):
    plan = executed(sampling.sample_modulo(spark, small))
    assert "row_number()" not in plan
    assert "BroadcastHashJoin" in plan


JOBS = [
    profiling.profile_table_columns,
    keys.pk_candidates_all_tables,
    keys.declared_key_check,
    references.find_fk_candidates_overlap,
    references.overlap_matrix,
    references.discover_relationships,
    references.declared_fk_check,
    references.orphan_reference_rows,
    catalog.list_tables_detailed,
    catalog.column_inventory,
    catalog.score_join_candidates,
    catalog.fk_target_tables,
    queries.q_set_ops,
    logs.latency_summary,
    logs.statement_audit_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products(spark, small, job):
    plan = executed(job(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_overlap_reads_each_table_once_and_joins_no_values(spark, small):
    plan = executed(references.overlap_matrix(spark, small)).split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 6
    assert "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = executed(queries.q_filter(spark, small))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(total_amount), EqualTo(status,delivered)" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,status:string,total_amount:decimal(10,2)>" in plan


def test_hot_value_is_folded_before_the_shuffle(spark):
    # Made-up column where one value holds a third of the rows.
    rows = [(1 if i % 3 == 0 else i,) for i in range(3000)]
    df = spark.createDataFrame(rows, "v bigint").repartition(6).selectExpr("v", "cast(v AS string) AS s")
    out = P.profile({"t": df})
    r = out.where("column_name = 'v'").first()
    assert r.distinct_count == len({v for (v,) in rows}) and r.total_rows == 3000
    plan = executed(out)
    assert "partial_count" in plan and "partial_bit_or" in plan  # map-side aggregates before the exchanges
