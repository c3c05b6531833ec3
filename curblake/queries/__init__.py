"""Ready-to-run queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` contains the input tables listed in :mod:`curblake.sources.inputs`. Queries that write
tables build them in a scratch lake and read the results back. Each ``*_sql`` module provides
reference DuckDB SQL for the corresponding query module, and the tests compare their results.
"""
