"""Spark SQL expression builders for the archive's row-level business rules.

These functions take and return SQL strings for use with `selectExpr`, `where` or
`pyspark.sql.functions.expr`. Each expression is sent to Spark in one call, regardless of nesting
depth, and is evaluated entirely in the JVM. Escape external values with `values.quoted`.
"""
