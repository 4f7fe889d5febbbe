"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL expression strings, so the same logic works with
``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``, and always runs inside the JVM.
"""
