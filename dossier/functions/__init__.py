"""Column expressions: address grammar, balance text, country matching, names.

Each function returns a :class:`pyspark.sql.Column` built from Spark's built-in
functions only, so it runs inside whole-stage code generation.
"""
