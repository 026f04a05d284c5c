"""Column-level conversions, written as Spark SQL expressions.

Each function takes a SQL string (a column name or any expression) and returns a SQL string for
``selectExpr``, ``where`` or ``expr``. They use only built-in functions, and their results are
independent of the session time zone and ANSI mode.

Strings are used instead of ``Column`` objects because flattening a ticket takes about a thousand
expression nodes. Building them one JVM call at a time adds seconds to every job and micro-batch.
"""
