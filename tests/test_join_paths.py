"""Join paths against a plain search, and tool figures over repeated deliveries and restarts."""

import os
import tempfile
from collections import defaultdict
from datetime import date, datetime

import pytest

from tablescope.operators.join_paths import join_paths, table_links
from tablescope.plans import warehouse


def shortest(links):
    """Search from each table, one layer after another, the smallest path first."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in near:
        paths, layer = {start: [start]}, [[start]]
        while layer:
            following = {}
            for path in sorted(layer):
                for n in near[path[-1]]:
                    if n not in paths:
                        following.setdefault(n, [*path, n])
            paths |= following
            layer = list(following.values())
        found |= {(start, end): path for end, path in paths.items() if start < end}
    return found


def as_found(df):
    rows = df.collect()
    found = {(r.from_uid, r.to_uid): r.path for r in rows}
    assert len(found) == len(rows) and all(r.joins == len(r.path) - 1 for r in rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_join_paths_of_a_catalog(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    tables, keys = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("catalog_tables", "key_constraints"))
    assert as_found(warehouse.find_join_paths(spark, folder)) == shortest(map(tuple, table_links(tables, keys).collect()))


def test_join_paths_of_rings_chains_and_repeated_names(spark):
    # Made-up tables: a ring of six, two tables named t7, one without links, a link to itself.
    names = [*range(1, 8), 7, 9]
    tables = spark.createDataFrame([(i + 1, "c", "s", f"t{n}") for i, n in enumerate(names)], "table_uid long, catalog_name string, schema_name string, table_name string")
    pairs = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 1), (1, 7), (1, 7), (2, 2), (3, 99)]
    keys = [("c", "s", f"t{a}", "FOREIGN KEY", None, f"t{b}") for a, b in pairs]
    kind = "catalog_name string, schema_name string, table_name string, constraint_type string, ref_schema_name string, ref_table_name string"
    got = as_found(join_paths(tables, spark.createDataFrame(keys, kind)))
    assert got == shortest([*pairs[:7], (1, 8)])
    assert got[1, 4] == [1, 2, 3, 4] and got[7, 8] == [7, 1, 8]
    assert join_paths(tables, spark.createDataFrame([], kind)).count() == 0
