"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that save data write to ``output``,
which defaults to a new directory in the shared working storage whose path is logged.
Where a result can be expressed in plain SQL, a constant next to the query holds the equivalent DuckDB SQL,
and the tests compare the two.
"""
