"""Column expressions: JSON decoding, grid rounding, distances, text, time.

Each function takes and returns `pyspark.sql.Column` objects, so the work
stays inside Spark's JVM expressions and whole-stage code generation.
"""
