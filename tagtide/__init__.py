"""tagtide: follow interest in programming languages with Spark.

Questions tagged on a Q&A site arrive from a historical snapshot, a month
partitioned Parquet lake, a relational staging table, landed API pages and a
message log.  The package validates and deduplicates them, keeps the lake in a
month/day layout, and builds daily, monthly and yearly counts per language,
compared with code-push activity from a code-hosting site.

Everything is a DataFrame transformation; I/O sits in ``sources`` and
``sinks``, multi-step jobs in ``plans`` and stream jobs in ``streaming``.
"""

__all__ = ["config"]
