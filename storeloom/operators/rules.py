"""First-failing-rule chains.

A rule is a ``(condition, reason)`` pair; the first rule whose condition holds
names the reason. A NULL condition counts as not holding, so a rule must make
its own decision about missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column, "Column | str"]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule that holds, else NULL."""
    expr = None
    for condition, reason in rules:
        value = F.lit(reason) if isinstance(reason, str) else reason
        holds = F.coalesce(condition, F.lit(False))
        expr = F.when(holds, value) if expr is None else expr.when(holds, value)
    return expr if expr is not None else F.lit(None).cast("string")
