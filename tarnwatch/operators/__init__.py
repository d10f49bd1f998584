"""Relational building blocks composed from Spark's DataFrame operators."""
