"""Text files for each key: the data dictionary's documents, and both ways of writing."""

import tempfile
import time
from pathlib import Path

from tablescope.plans import warehouse
from tablescope.sources.written import write_text_files


def texts_by_folder(top):
    return {place.name: sorted("".join(f.read_text() for f in place.glob("*.txt")).splitlines()) for place in Path(top).glob("*=*")}


def test_thousands_of_documents_are_files_of_their_own_in_seconds(spark, small):
    source, output = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    # A made-up warehouse of 6,000 tables with one column each and no keys.
    tables = spark.range(6000).selectExpr("id AS table_uid", "'c' AS catalog_name", "'s' AS schema_name", "concat('t', id) AS table_name", "'BASE TABLE' AS table_type")
    columns = spark.range(6000).selectExpr("id AS column_uid", "id AS table_uid", "'é' AS column_name", "'int' AS data_type", "true AS is_nullable", "1 AS ordinal_position")
    keys = spark.read.parquet(f"{small}/key_constraints.parquet").limit(0)
    for name, rows in (("catalog_tables", tables), ("catalog_columns", columns), ("key_constraints", keys)):
        rows.write.parquet(f"{source}/{name}.parquet")
    began = time.monotonic()
    documents = warehouse.document_catalog(spark, source, output)
    assert time.monotonic() - began < 15  # starting a process for each file takes over 30 s
    (markdown,) = Path(output).glob("*/markdown")
    written = {f"table_uid={r.table_uid}": sorted(r.document.splitlines() + [""]) for r in documents.collect()}
    assert len(written) == 6000 and texts_by_folder(markdown) == written
    assert (markdown / "_SUCCESS").exists()


def test_mounted_and_other_file_systems_get_the_same_files(spark):
    top = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.texts.link./out", f"file://{top}")
    rows = spark.createDataFrame([(1, "a\nb"), (1, "c"), (2, None), (None, "ü"), (3, "")], "id long, text string")
    write_text_files(rows, "id", "text", f"{top}/with space")
    write_text_files(rows, "id", "text", "viewfs://texts/out/other")
    got = texts_by_folder(f"{top}/with space")
    assert got == {"id=1": ["a", "b", "c"], "id=2": [""], "id=3": [""], "id=__HIVE_DEFAULT_PARTITION__": ["ü"]}
    assert texts_by_folder(f"{top}/other") == got
