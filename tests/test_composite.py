"""Composite keys against a search through all column sets, on small made-up tables."""

import random
from itertools import combinations

from tablescope.operators.composite import composite_keys


def by_brute_force(rows, names):
    usable = [k for k in range(len(names)) if all(r[k] is not None for r in rows)]
    keys = []
    for size in range(1, len(usable) + 1):
        for s in combinations(usable, size):
            if rows and not any(set(k) <= set(s) for k in keys) and len({tuple(r[k] for k in s) for r in rows}) == len(rows):
                keys.append(s)
    return {(", ".join(names[k] for k in s), len(s)) for s in keys if len(s) > 1}


def test_composite_keys_match_brute_force(spark):
    rnd = random.Random(4)
    names = ["id", "a", "b", "c", "d", "e.f"]
    tables, expected = {}, set()
    for t, size in enumerate([0, 1, 12, 40, 60]):
        rows = [(i if t % 2 else i // 2, rnd.randrange(9), rnd.choice("xyzXY "), rnd.choice([0.0, 1.5, 2.5]), rnd.randrange(7), rnd.choice([1, 2, 3])) for i in range(size)]
        tables[f"t{t}"] = spark.createDataFrame(rows, "id long, a int, b string, c double, d int, `e.f` int")
        expected |= {(f"t{t}", *key) for key in by_brute_force(rows, names)}
    copies = [(1, "x"), (2, "x"), (1, "x")]
    tables["copies"] = spark.createDataFrame(copies, "a int, b string")
    tables["nulls"] = spark.createDataFrame([(1, "x"), (1, None), (2, "x")], "a int, b string")
    tables["zeros"] = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, float("nan"))], "a int, b double")
    got = {tuple(r) for r in composite_keys(spark, tables).collect()}
    assert got == expected and len(got) > 2
