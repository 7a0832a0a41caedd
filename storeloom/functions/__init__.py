"""Column-level helpers. Everything here returns a ``Column`` built from
``pyspark.sql.functions`` so that it stays inside whole-stage code generation."""
