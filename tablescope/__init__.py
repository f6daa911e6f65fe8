"""tablescope: profiling, key discovery and reference discovery for tables on Spark.

Every job is a Spark DataFrame plan over the caller's tables: column profiles,
primary-key and foreign-key candidates with exact value overlap, table
inventories and paging, samples, display shaping, row-capped read queries and
audits of logged SQL and server logs. Results are raw facts (counts, flags,
overlaps), never scores or labels, apart from the optional join-candidate scorer.
"""

__version__ = "0.1.0"

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
