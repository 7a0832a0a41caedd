"""Row changes for file tables, written as new table versions.

File tables have no UPDATE or DELETE, so each mutation returns the table's
next version as a DataFrame; the caller writes it to a new path and never
over the table being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reference_counts(parent: DataFrame, parent_key: str, child: DataFrame, fk_col: str) -> DataFrame:
    """``(parent_key, referencing_rows)`` for every parent row (0 when unreferenced)."""
    per_key = child.groupBy(fk_col).agg(F.count(F.lit(1)).alias("referencing_rows"))
    joined = parent.select(parent_key).join(per_key, parent[parent_key] == per_key[fk_col], "left")
    return joined.select(parent_key, F.coalesce("referencing_rows", F.lit(0)).cast("bigint").alias("referencing_rows"))


def delete_cascade(child: DataFrame, fk_col: str, deleted_keys: DataFrame, key_col: str) -> DataFrame:
    """The child table without rows belonging to deleted parents."""
    gone = deleted_keys.select(F.col(key_col).alias(fk_col))
    return child.join(gone, fk_col, "left_anti")


def split_blocked(candidates: DataFrame, key_col: str, blockers: DataFrame, fk_col: str) -> DataFrame:
    """Candidates with a boolean ``blocked``: some blocker row references them (restricted delete)."""
    blocking = blockers.select(F.col(fk_col).alias(key_col)).distinct().withColumn("blocked", F.lit(True))
    return (candidates.join(blocking, key_col, "left")
            .withColumn("blocked", F.coalesce(F.col("blocked"), F.lit(False))))
