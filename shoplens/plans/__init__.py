"""Jobs over a data folder: each reads the raw tables, applies operators and returns a DataFrame.

Every job takes ``(spark, root, ...)`` where ``root`` holds the raw tables,
with parameters defaulting to the dashboard's behaviour: a date defaults to
the latest date in the input. Beside each job sits DuckDB SQL that states the
same result independently; the test suite compares the two.
"""
