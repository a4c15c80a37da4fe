"""Scalar expression builders. Each takes and returns Spark SQL strings, so it runs in Spark's generated code."""
