"""Changes between periods and between catalog states, against plain Python over the same rows."""

import datetime
import os

from pyspark.sql import functions as F

from tablescope.operators.changes import schema_drift
from tablescope.plans.profiling import compare_profile_periods
from tablescope.sources.tables import read_table


def test_periods_match_plain_counts(spark, small, data_dir):
    since = datetime.datetime(2026, 1, 1)
    one = lambda v: "nan" if v != v else v  # NaN is one value
    for folder in (small, os.path.join(data_dir, "odd")):
        got = {(r.table_name, r.column_name): tuple(r)[2:] for r in compare_profile_periods(spark, folder).collect()}
        seen = set()
        for table in ("shop_customers", "products", "shop_orders", "product_reviews"):
            df = read_table(spark, folder, table)
            rows, split = df.collect(), "order_date" if table == "shop_orders" else "created_at"
            halves = [r for r in rows if r[split] < since], [r for r in rows if r[split] >= since]
            for name, kind in df.dtypes:
                if kind.startswith(("array", "struct", "binary")):
                    continue
                seen.add((table, name))
                old, new = ({one(r[name]) for r in half if r[name] is not None} for half in halves)
                shares = [100.0 * sum(r[name] is None for r in half) / max(1, len(half)) for half in halves]
                assert got[table, name] == (*map(len, halves), *shares, len(old), len(new), len(new - old), len(old - new)), (table, name)
        assert seen == set(got)


def test_equal_and_swapped_catalog_states(spark, small):
    tables, columns = read_table(spark, small, "catalog_tables"), read_table(spark, small, "catalog_columns")
    other = tables.where("table_uid % 5 <> 1"), columns.where("column_uid % 7 <> 2").withColumn("is_nullable", F.col("column_uid") % 3 == 0)
    assert schema_drift((tables, columns), (tables, columns)).count() == 0
    ahead, back = ({r.table_uid: r for r in schema_drift(*pair).collect()} for pair in (((tables, columns), other), (other, (tables, columns))))
    swap = {"added": "removed", "removed": "added", "modified": "modified"}
    assert {k: (r.change, r.added_columns, r.removed_columns, r.changed_columns) for k, r in ahead.items()} == {
        k: (swap[r.change], r.removed_columns, r.added_columns, r.changed_columns) for k, r in back.items()
    }
