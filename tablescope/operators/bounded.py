"""Row-capped read-only queries over registered tables.

A statement is classed with the same keyword rules as the SQL audit
(``functions.sqltext``); any denied piece blocks it. An allowed statement runs
through ``spark.sql`` with an outer ``limit(cap)``, so the cap holds whatever LIMIT
or TOP the text carries; a leading ``SELECT [DISTINCT] TOP n`` is read as a limit of
n. The full result is counted only when the cap is reached.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.sqltext import classify_statement, remove_comments_outside_quotes, trim_space

# Row cap bounds and default.
CAP_MIN = 1
CAP_MAX = 10000
CAP_DEFAULT = 1000

_TOP = re.compile(r"^(\s*SELECT\s+(?:DISTINCT\s+)?)TOP\s*\(?\s*(\d+)\s*\)?\s+", re.IGNORECASE)


class BlockedStatementError(PermissionError):
    def __init__(self, categories):
        super().__init__("statement blocked: " + ", ".join(categories))
        self.categories = list(categories)


@dataclass
class BoundedResult:
    """Rows of a capped statement (empty when refused) and its status: 'ok' or 'blocked: <categories>'.

    The counts are taken when first asked for; the full result is counted only when the rows
    reach the cap.
    """

    rows: DataFrame
    row_limit: int
    status: str = "ok"
    full: DataFrame | None = None

    @cached_property
    def rows_returned(self) -> int:
        return self.rows.count()

    @property
    def at_cap(self) -> bool:
        return self.rows_returned == self.row_limit

    @cached_property
    def rows_available(self) -> int | None:
        """Rows without the cap; None when the cap was not reached."""
        return self.full.count() if self.at_cap and self.full is not None else None

    @property
    def limited(self) -> bool:
        """Whether the cap left rows out."""
        return (self.rows_available or 0) > self.rows_returned


def check_cap(cap: int) -> int:
    if not (CAP_MIN <= cap <= CAP_MAX):
        raise ValueError(f"row cap must be between {CAP_MIN} and {CAP_MAX}, got {cap}")
    return cap


def statement_categories(spark: SparkSession, statement: str) -> list[str | None]:
    """Category per piece of one statement (None = allowed), by the audit rules."""
    row = (
        spark.createDataFrame([(statement,)], "s string")
        .select(F.transform(classify_statement(F.col("s")), lambda x: x["category"]).alias("c"))
        .first()
    )
    return list(row["c"])


def spark_sql_text(statement: str) -> tuple[str, int | None]:
    """Comment-free text for ``spark.sql`` and the TOP n it carried, if any."""
    cleaned = statement.strip().rstrip(";").strip()
    m = _TOP.match(cleaned)
    if m:
        return m.group(1) + cleaned[m.end():], int(m.group(2))
    return cleaned, None


def runnable(statement):
    """Column expression: the statement without comments (quoted text kept), trimmed."""
    return trim_space(remove_comments_outside_quotes(statement))


def _runnable_text(spark: SparkSession, statement: str) -> str:
    return spark.createDataFrame([(statement,)], "s string").select(runnable(F.col("s"))).first()[0]


_JAVA_WORD = re.compile(r"java_method|reflect|identifier", re.IGNORECASE)


def calls_java(rows: DataFrame) -> bool:
    """Whether the analysed plan of ``rows`` holds a function that calls Java code by name."""
    seq = lambda found: [found.apply(i) for i in range(found.length())]
    waiting = [(rows._jdf.queryExecution().analyzed(), True)]
    while waiting:
        node, is_plan = waiting.pop()
        if "Reflect" in node.getClass().getSimpleName():
            return True
        waiting += [(c, is_plan) for c in seq(node.children())]
        if is_plan:
            waiting += [(c, True) for c in seq(node.subqueries())] + [(e, False) for e in seq(node.expressions())]
    return False


def writes(spark: SparkSession, text: str) -> bool:
    """Whether Spark's own parser finds a write or command in ``text``.

    The keyword rules read quotes as the audited dialect does; Spark also knows backslash
    escapes, so only its parser says for certain what would run.
    """
    jvm = spark.sparkContext._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    kinds = [loader.loadClass(f"org.apache.spark.sql.catalyst.plans.logical.{k}") for k in ("Command", "ParsedStatement")]
    waiting = [spark._jsparkSession.sessionState().sqlParser().parsePlan(text)]
    while waiting:
        node = waiting.pop()
        if any(kind.isInstance(node) for kind in kinds):
            return True
        children = node.children()
        waiting += [children.apply(i) for i in range(children.length())]
    return False


def execute_bounded(spark: SparkSession, statement: str, cap: int = CAP_DEFAULT) -> BoundedResult:
    """Validate and run a read-only statement with a row cap (tables must be registered views)."""
    if statement is None or not statement.strip():
        raise ValueError("statement is empty")
    check_cap(cap)
    categories = [c for c in statement_categories(spark, statement) if c is not None]
    if categories:
        # Refused: no rows, and a status naming the denied categories in piece order.
        blocked = ", ".join(dict.fromkeys(categories))
        return BoundedResult(spark.createDataFrame([], "blocked string").limit(0), cap, f"blocked: {blocked}")
    text, top = spark_sql_text(_runnable_text(spark, statement))
    result = None if writes(spark, text) else spark.sql(text)
    if result is None or (_JAVA_WORD.search(text) and calls_java(result)):
        return BoundedResult(spark.createDataFrame([], "blocked string").limit(0), cap, "blocked: write")
    if top is not None:
        result = result.limit(top)
    return BoundedResult(result.limit(cap), cap, full=result)


def summary(spark: SparkSession, statement: str, cap: int = CAP_DEFAULT) -> DataFrame:
    """One row: row_limit, rows_returned, at_cap, rows_available (only at the cap), limited."""
    res = execute_bounded(spark, statement, cap)
    if res.status != "ok":
        raise BlockedStatementError([res.status[len("blocked: "):]])
    return spark.createDataFrame(
        [(cap, res.rows_returned, res.at_cap, res.rows_available, res.limited)],
        "row_limit int, rows_returned bigint, at_cap boolean, rows_available bigint, limited boolean",
    )
