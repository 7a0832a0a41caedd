"""Counting constraint violations of a table against its spec.

Spark's file tables accept rows that break NOT NULL, CHECK, UNIQUE or
foreign keys, so these operators measure them. Column rules (NOT NULL,
CHECK, length) are counted together in one aggregate pass over the table;
each UNIQUE and foreign key is one aggregation or anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """``(rule, violations)`` for named *failure* conditions, counted in one pass."""
    counts = df.agg(*[F.count_if(F.coalesce(failed, F.lit(False))).alias(f"r{i}")
                      for i, (_, failed) in enumerate(rules)])
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                                for i, (name, _) in enumerate(rules)]))
    return counts.select(pairs.alias("p")).select("p.rule", "p.violations")


def unique_violations(df: DataFrame, cols: Sequence[str], rule: str) -> DataFrame:
    """Rows beyond the first per key value (rows with a NULL key part are not counted)."""
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    per_key = df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations")


def foreign_key_violations(child: DataFrame, fk_col: str, parent: DataFrame, parent_key: str,
                           rule: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row."""
    keys = parent.select(F.col(parent_key).alias(fk_col))
    orphans = child.where(F.col(fk_col).isNotNull()).join(keys, fk_col, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations")
