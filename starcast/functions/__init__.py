"""Row-level Spark SQL expression builders for ``selectExpr``, ``where`` and ``expr``.

Each function takes and returns SQL strings, so a whole expression is passed to Spark in one call and
runs in generated code, whether it is used in the DataFrame API or in a SQL statement.
"""
