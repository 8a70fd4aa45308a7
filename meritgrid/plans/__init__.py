"""Named queries: functions that take ``(spark, data_dir)`` and run operators and jobs on a data directory's tables.

A query ``x`` is paired with ``X_SQL``, a minimal reference implementation in DuckDB SQL over the same tables. The
library never runs this SQL; the tests use it to verify the query's results.
"""
