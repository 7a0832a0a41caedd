"""Store keys: new ids, raw-id key maps and foreign-key resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.operators.ordering import number_in_order

# A key map of so many rows takes about 100 MB in each executor.
SENT_ROWS = 2_000_000


def next_id(stored: DataFrame, id_col: str = "id") -> int:
    """First free id after the stored rows (1 for an empty table); a scalar action."""
    top = stored.agg(F.max(id_col).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def assign_ids(rows: DataFrame, order_col: str, first_id: int, id_col: str, where=None) -> DataFrame:
    """Give the rows where ``where`` holds consecutive ids from ``first_id`` in input order."""
    return number_in_order(rows, order_col, first_id, id_col, where)


def key_map(mapped: DataFrame, raw_col: str, id_col: str, preference: Sequence[str]) -> DataFrame:
    """One ``(raw_id, id)`` per raw id; among repeats the largest ``preference`` tuple wins.

    ``preference`` lists columns compared in order, e.g. ``(is_new, line_no)``
    makes a new row beat a reused one and a later line beat an earlier one.
    """
    ranked = F.struct(*[F.col(c) for c in preference])
    return (mapped.where(F.col(raw_col).isNotNull())
            .groupBy(raw_col).agg(F.max_by(id_col, ranked).alias(id_col)))


def sent_whole(mapping: DataFrame) -> DataFrame:
    """The key map, sent to all tasks if it has few rows, so that the many rows that look it up need not move for it."""
    return F.broadcast(mapping) if mapping.count() <= SENT_ROWS else mapping


def resolve(child: DataFrame, fk_col: str, mapping: DataFrame, raw_col: str, id_col: str,
            out_col: str) -> DataFrame:
    """Add ``out_col``: the stored id that ``child.fk_col`` (a raw id) maps to, else NULL."""
    m = mapping.select(F.col(raw_col).alias("_fk_raw"), F.col(id_col).alias(out_col))
    return child.join(m, child[fk_col] == m["_fk_raw"], "left").drop("_fk_raw")


def lookup_existing(batch: DataFrame, batch_key: str, stored: DataFrame, stored_key_expr, id_col: str,
                    out_col: str) -> DataFrame:
    """Add ``out_col``: the highest stored id whose natural key equals the batch key."""
    index = (stored.select(stored_key_expr.alias("_natural_key"), F.col(id_col))
             .groupBy("_natural_key").agg(F.max(id_col).alias(out_col)))
    return batch.join(index, batch[batch_key] == index["_natural_key"], "left").drop("_natural_key")
