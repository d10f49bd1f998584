"""Column builders: every function here returns a ``pyspark.sql.Column``.

They compile to JVM expressions, so they stay inside whole-stage codegen.
"""
