"""Jobs over the server log and the tool-call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import logs as L
from tablescope.sources.tables import read_table


def redact_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Server log rows with credential-bearing messages replaced by a redaction notice."""
    df = read_table(spark, folder, "server_log")
    return L.redact_messages(df, "message", keep=["log_id", "logged_at", "level", "logger", "message"])


def strip_sql_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Logged SQL statements with line and block comments removed and trimmed."""
    return L.strip_statement_comments(read_table(spark, folder, "query_log"))


def classify_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of every logged SQL batch classed as read or a denied kind of operation."""
    return L.classify_statements(read_table(spark, folder, "query_log"))


def statement_audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily classed statement pieces and calls per client and category."""
    return L.statement_audit_summary(read_table(spark, folder, "query_log"))


def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duration statistics and percentiles per tool."""
    return L.latency_summary(read_table(spark, folder, "query_log"), "tool_name", "duration_ms")


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles per tool and client in one pass."""
    return L.approx_percentiles(read_table(spark, folder, "query_log"), ["tool_name", "client_name"], "duration_ms")


def redacted_profile_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent redacted messages per logger."""
    return L.redacted_profile_samples(read_table(spark, folder, "server_log"))


REDACT_MESSAGES_SQL = """
SELECT log_id, logged_at, level, logger,
       CASE WHEN w IS NULL THEN message ELSE '[REDACTED - contains ' || w || ']' END AS message, w AS redacted_word
FROM (SELECT *, CASE WHEN NOT (contains(message, '=') OR contains(message, ':')) THEN NULL
                     WHEN contains(lower(message), 'password') THEN 'password'
                     WHEN contains(lower(message), 'pwd') THEN 'pwd'
                     WHEN contains(lower(message), 'secret') THEN 'secret'
                     WHEN contains(lower(message), 'token') THEN 'token'
                     WHEN contains(lower(message), 'key') THEN 'key'
                     WHEN contains(lower(message), 'credential') THEN 'credential' END AS w
      FROM server_log)
"""

LATENCY_SUMMARY_SQL = """
WITH v AS (SELECT tool_name, duration_ms AS x,
                  row_number() OVER (PARTITION BY tool_name ORDER BY duration_ms) - 1 AS i,
                  count(*) OVER (PARTITION BY tool_name) AS n
           FROM query_log WHERE duration_ms IS NOT NULL)
SELECT tool_name, any_value(n) AS n, min(x) AS min_ms, max(x) AS max_ms, avg(x) AS mean_ms,
       CASE WHEN any_value(n) < 2 THEN 0.0 ELSE stddev_samp(x) END AS stdev_ms,
       (max(x) FILTER (WHERE i = (n - 1) // 2) + max(x) FILTER (WHERE i = n // 2)) / 2.0 AS median_ms,
       max(x) FILTER (WHERE i = least(floor(n * 0.95), n - 1)) AS p95_ms,
       max(x) FILTER (WHERE i = least(floor(n * 0.99), n - 1)) AS p99_ms
FROM v GROUP BY tool_name
"""

REDACTED_PROFILE_SAMPLES_SQL = """
WITH r AS (
  SELECT logger, CASE WHEN w IS NULL THEN message ELSE '[REDACTED - contains ' || w || ']' END AS message
  FROM (SELECT *, CASE WHEN NOT (contains(message, '=') OR contains(message, ':')) THEN NULL
                       WHEN contains(lower(message), 'password') THEN 'password'
                       WHEN contains(lower(message), 'pwd') THEN 'pwd'
                       WHEN contains(lower(message), 'secret') THEN 'secret'
                       WHEN contains(lower(message), 'token') THEN 'token'
                       WHEN contains(lower(message), 'key') THEN 'key'
                       WHEN contains(lower(message), 'credential') THEN 'credential' END AS w
        FROM server_log)
), f AS (SELECT logger, message, count(*) AS frequency FROM r GROUP BY ALL)
SELECT logger, rank, message, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY logger ORDER BY frequency DESC, message)::INTEGER AS rank FROM f)
WHERE rank <= 10
"""


STRIP_SQL_COMMENTS_SQL = """
SELECT query_id, statement,
       regexp_replace(regexp_replace(regexp_replace(statement, '--[^\\n]*', '', 'g'), '(?s)/\\*.*?\\*/', '', 'g'),
                      '^\\s+|\\s+$', '', 'g') AS stripped
FROM query_log WHERE statement IS NOT NULL
"""

REDACT_LOG_STREAM_SQL = """
SELECT log_id, logged_at, ingested_at,
       CASE WHEN w IS NULL THEN message ELSE '[REDACTED - contains ' || w || ']' END AS message, w AS redacted_word
FROM (SELECT *, CASE WHEN NOT (contains(message, '=') OR contains(message, ':')) THEN NULL
                     WHEN contains(lower(message), 'password') THEN 'password'
                     WHEN contains(lower(message), 'pwd') THEN 'pwd'
                     WHEN contains(lower(message), 'secret') THEN 'secret'
                     WHEN contains(lower(message), 'token') THEN 'token'
                     WHEN contains(lower(message), 'key') THEN 'key'
                     WHEN contains(lower(message), 'credential') THEN 'credential' END AS w
      FROM server_log)
"""


# The statement audit stated in DuckDB SQL: comments outside quotes removed, quoted text
# masked, split on ';' into non-blank pieces, each piece classed by its leading word.
STATEMENT_PIECES_SQL = r"""
WITH src AS (
  SELECT query_id, submitted_at, client_name,
         regexp_replace(
           regexp_replace(statement, '(''(?:[^'']|'''')*''|"[^"]*"|\[[^\]]*\])|--[^\n]*|(?s:/\*.*?\*/)', '\1', 'g'),
           '''(?:[^'']|'''')*''|"[^"]*"|\[[^\]]*\]', ' q ', 'g') AS masked
  FROM query_log WHERE statement IS NOT NULL
),
parts AS (
  SELECT query_id, submitted_at, client_name,
         list_filter(list_transform(string_split(masked, ';'), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
                     lambda p: p <> '') AS ps
  FROM src
),
pieces AS (
  SELECT query_id, submitted_at, client_name, unnest(range(len(ps2)))::INTEGER AS statement_index, unnest(ps2) AS piece
  FROM (SELECT *, CASE WHEN len(ps) = 0 THEN [''] ELSE ps END AS ps2 FROM parts)
),
w AS (
  SELECT *, upper(piece) AS u, regexp_extract(upper(piece), '^([A-Z_]+)', 1) AS first,
         regexp_extract(upper(piece), '\b(INSERT|UPDATE|DELETE|MERGE)\b', 1) AS cte_write,
         regexp_extract(regexp_replace(upper(piece), '^[A-Z_]+', ''),
           '\b(INSERT|UPDATE|DELETE|MERGE|CREATE|ALTER|DROP|TRUNCATE|GRANT|REVOKE|DENY|EXEC|EXECUTE|SHUTDOWN|DBCC|KILL|BACKUP|RESTORE|RECONFIGURE|USE|SET|DECLARE|CHECKPOINT)\b', 1) AS inner_word
  FROM pieces
),
c AS (
  SELECT *,
    CASE
      WHEN first = 'SELECT' THEN
        CASE WHEN regexp_matches(u, '\bINTO\b')
              AND (NOT regexp_matches(u, '\bFROM\b')
                   OR length(regexp_extract(u, '(?s)^(.*?)\bINTO\b', 1)) < length(regexp_extract(u, '(?s)^(.*?)\bFROM\b', 1)))
             THEN 'select_into' END
      WHEN first = 'WITH' THEN CASE WHEN cte_write <> '' THEN 'cte_wrapped_write' END
      WHEN first IN ('IF', 'WHILE', 'BEGIN') THEN
        CASE WHEN inner_word IN ('INSERT', 'UPDATE', 'DELETE', 'MERGE') THEN 'dml'
             WHEN inner_word IN ('CREATE', 'ALTER', 'DROP', 'TRUNCATE') THEN 'ddl'
             WHEN inner_word IN ('GRANT', 'REVOKE', 'DENY') THEN 'dcl'
             WHEN inner_word IN ('EXEC', 'EXECUTE') THEN 'stored_procedure'
             WHEN inner_word <> '' THEN 'operational' END
      WHEN first IN ('INSERT', 'UPDATE', 'DELETE', 'MERGE') THEN 'dml'
      WHEN first IN ('CREATE', 'ALTER', 'DROP', 'TRUNCATE') THEN 'ddl'
      WHEN first IN ('GRANT', 'REVOKE', 'DENY') THEN 'dcl'
      WHEN first IN ('EXEC', 'EXECUTE') THEN 'stored_procedure'
      WHEN first IN ('SHUTDOWN', 'DBCC', 'KILL', 'BACKUP', 'RESTORE', 'RECONFIGURE', 'USE', 'SET', 'DECLARE', 'CHECKPOINT')
        THEN 'operational'
      ELSE 'parse_failure'
    END AS category,
    CASE
      WHEN first = 'SELECT' THEN 'select'
      WHEN first = 'WITH' THEN CASE WHEN cte_write = '' THEN 'select'
                                    WHEN lower(cte_write) IN ('insert', 'update', 'delete') THEN lower(cte_write)
                                    ELSE 'other' END
      WHEN first IN ('INSERT', 'UPDATE', 'DELETE') THEN lower(first)
      ELSE 'other'
    END AS query_type
  FROM w
)
"""

STATEMENT_AUDIT_SUMMARY_SQL = STATEMENT_PIECES_SQL + """
SELECT submitted_at::DATE AS day, client_name, coalesce(category, 'allowed') AS category, count(*) AS pieces,
       count(DISTINCT query_id) AS calls
FROM c GROUP BY ALL
"""

CLASSIFY_STATEMENTS_STREAM_SQL = STATEMENT_PIECES_SQL + """
SELECT query_id, submitted_at, statement_index, query_type, category FROM c
"""

CLASSIFY_STATEMENTS_SQL = STATEMENT_PIECES_SQL + """
SELECT query_id, statement_index, query_type, category,
       bool_and(category IS NULL) OVER (PARTITION BY query_id) AS batch_allowed
FROM c
"""
