"""Predefined queries over a folder of raw tables.

Each query is a function ``(spark, data_dir)`` that returns a DataFrame; other parameters are optional.
If ``lake_dir`` is given, the query reads the silver tables stored there instead of cleaning the raw
records again, and persists its output there. Otherwise it writes to a temporary folder that
exists until the application ends.

Most queries have a DuckDB statement of the same name alongside them. It is a reference implementation
in plain SQL, and the tests compare the two results.
"""
