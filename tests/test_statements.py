"""SQL texts of any size and content, and the outcome of capped statements. All statements are made up for the tests."""

import pytest
from tablescope.operators import bounded

MB = 1_000_000


def test_outcome_of_a_capped_statement(spark):
    spark.range(25).createOrReplaceTempView("numbers")
    some = bounded.execute_bounded(spark, "SELECT id FROM numbers", 10)
    assert (some.rows_returned, some.limited, some.rows_available) == (10, True, 25)
    exact = bounded.execute_bounded(spark, "SELECT id FROM numbers", 25)
    assert (exact.rows_returned, exact.limited, exact.rows_available) == (25, False, 25)
    fewer = bounded.execute_bounded(spark, "SELECT TOP 5 id FROM numbers", 10)
    assert (fewer.rows_returned, fewer.limited, fewer.rows_available) == (5, False, None)
    refused = bounded.execute_bounded(spark, "DELETE FROM numbers", 10)
    assert (refused.rows_returned, refused.limited, refused.rows_available) == (0, False, None)


def test_only_real_calls_of_java_code_are_refused(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    for harmless in ("SELECT 'reflect' AS a FROM numbers", "SELECT id AS reflect FROM numbers", "SELECT 'java_method(1)' AS identifier FROM numbers"):
        assert bounded.execute_bounded(spark, harmless).rows_returned == 3
    call = "('java.lang.System', 'lineSeparator')"
    for text in (
        f"SELECT reflect{call}",
        f"SELECT id FROM numbers WHERE id = length(java_method{call})",
        f"WITH a AS (SELECT try_reflect{call} AS x) SELECT x FROM a",
        f"SELECT (SELECT reflect{call} FROM numbers LIMIT 1) AS x",
        f"SELECT IDENTIFIER('ref' || 'lect'){call}",
    ):
        assert bounded.execute_bounded(spark, text).status == "blocked: write", text
