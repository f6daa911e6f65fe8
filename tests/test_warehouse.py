"""Warehouse-wide jobs, exact overlap of long decimals, and damaged tables, on small made-up tables."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tablescope.operators.profile import column_refs
from tablescope.operators.quarantine import key_violations
from tablescope.operators.references import value_overlap
from tablescope.plans import profiling, references, warehouse

CONSTRAINTS = "table_name string, column_name string, constraint_type string, constraint_name string, ref_table_name string, ref_column_name string"


def test_rows_that_break_declared_keys(spark):
    tables = {
        "a": spark.createDataFrame([(1, "x", 7), (1, "X", None), (2, "x", 8), (None, None, 7)], "id long, code string, b_id long"),
        "b": spark.createDataFrame([(7,), (7,), (9,)], "id long"),
    }
    declared = [
        ("a", "id", "PRIMARY KEY", "pk", None, None),
        ("a", "code", "UNIQUE", "uq", None, None),
        ("a", "b_id", "FOREIGN KEY", "fk", "b", "id"),
        ("a", "gone", "UNIQUE", "no", None, None),
    ]
    found = key_violations(tables, spark.createDataFrame(declared, CONSTRAINTS))
    assert list(found) == ["a"]
    got = sorted((r._constraint_name, r._reason, r._value or "", r.id or 0) for r in found["a"].collect())
    assert got == [
        ("fk", "missing", "8", 2), ("pk", "null", "", 0), ("pk", "repeated", "1", 1), ("pk", "repeated", "1", 1),
        ("uq", "repeated", "x", 1), ("uq", "repeated", "x", 2),
    ]


def test_quarantine_counts_every_broken_row_of_a_shop(spark, data_dir):
    got = warehouse.quarantine_key_violations(spark, os.path.join(data_dir, "odd"))
    assert got.count() == got.select("table_name", "constraint_name", "row_id").distinct().count() > 0
    assert got.where("reason = 'null' AND value IS NOT NULL OR source_rows < 1").count() == 0


def overlap(source, target):
    return value_overlap(source, column_refs("s", source)[0], target, column_refs("t", target)[0]).first()


def test_long_decimals_overlap_by_all_their_digits(spark):
    numbers = lambda values, kind: spark.createDataFrame([(Decimal(v),) for v in values], f"v {kind}")
    long = ["12345678901234567890", "12345678901234567891", "5"]
    assert overlap(numbers(long, "decimal(20,0)"), numbers(["12345678901234567892", "5"], "decimal(20,0)")).overlap_count == 1
    assert overlap(numbers(long, "decimal(20,0)"), numbers([long[0] + ".00", "5.00"], "decimal(24,2)")).overlap_count == 2
    assert overlap(numbers(["0.10", "0"], "decimal(20,2)"), spark.createDataFrame([(0.1,), (-0.0,)], "v double")).overlap_count == 2


def test_keys_of_catalog_tables_by_name_pattern(spark, small):
    from_files = references.find_fk_candidates_by_pattern(spark, small).collect()
    assert {r.target_table for r in from_files} == {"products", "product_reviews"}
    assert {r.search_scope for r in from_files} == {"schema: shop, pattern: product%, pk_candidates_only: true"}
    for name in (*references.SHOP_TABLES, "key_constraints"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).createOrReplaceTempView(name)
    assert sorted(references.find_fk_candidates_by_pattern(spark, None).collect()) == sorted(from_files)


def test_a_table_with_damaged_pages_is_reported_and_the_others_profiled(spark, tmp_path):
    for name in ("good", "bad"):
        spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v")).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    (part,) = (tmp_path / "bad.parquet").glob("part-*")
    data = bytearray(part.read_bytes())
    data[100 : len(data) // 2] = bytes(len(data) // 2 - 100)  # damaged on purpose
    part.write_bytes(data)
    for checksum in (tmp_path / "bad.parquet").glob(".part-*.crc"):
        checksum.unlink()
    out = f"{tmp_path}/out"
    got = profiling.profile_all_tables(spark, str(tmp_path), ("bad", "good"), out)
    assert [r.table_name for r in got.collect()] == ["good"]
    assert {(r.table_name, r.status) for r in profiling.profile_status(spark, out).collect()} == {("good", "done"), ("bad", "failed")}
