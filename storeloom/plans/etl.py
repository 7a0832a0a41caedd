"""Loading the five feeds into a store, with one reject log.

``run_etl`` loads customers, products, orders, order lines and payments in
that order. Each child resolves its parents through the key maps of this load
only. A feed's decided lines are written once, which fixes its ids and is what its
children build on. The rows to store are written next, and one commit adds them to
the store together with the fates of their lines. When any order line is loaded, the
totals of orders are brought up to date, as a commit of its own: those with lines
stored since this was last done are summed again, and only files with an order
whose total changed are written anew.
The reject log covers every feed that was decided, also when a later step fails,
and is not written when nothing was rejected.

Because the store knows which feeds were decided, ``resume_etl`` finishes a load
that stopped anywhere, and ``retry_orphans`` loads rejected children once their
parents can be found, without storing any line twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeloom.operators.keys import next_id
from storeloom.plans import loads
from storeloom.plans.totals import changed_totals, with_totals
from storeloom.sources.csv_io import write_csv
from storeloom.sources.files import write_table
from storeloom.sources.store import Ledger, Store, Version
from storeloom.sources.tables import LOAD_ORDER

# Columns of the reject log, in order: feed columns first seen over the five
# feeds in load order, between the source table / line and the reason.
REJECT_LOG_COLUMNS = (
    "source_table", "line_no", "id", "name", "email", "phone", "address", "created_at", "title", "description",
    "category", "brand", "price", "discount_percentage", "stock_quantity", "rating", "availability_status",
    "minimum_order_quantity", "updated_at", "customer_id", "order_date", "status", "total_amount", "order_id",
    "product_id", "quantity", "unit_price", "amount", "payment_date", "method", "rejection_reason",
)


OUTCOME_COUNTS = "source_table string, total_rows bigint, inserted bigint, existing bigint, rejected bigint"


@dataclass
class RunResult:
    """What one run over a store produced; every frame here reads the run's written output."""

    store: Store
    classified: dict[str, DataFrame] = field(default_factory=dict)
    raw_columns: dict[str, list[str]] = field(default_factory=dict)
    decided_now: list[str] = field(default_factory=list)
    table_counts: dict[str, tuple[int, int, int, int]] = field(default_factory=dict)
    reject_log_path: str | None = None

    def counts(self) -> DataFrame:
        """Per source table: feed rows, inserted, existing and rejected."""
        return self.store.spark.createDataFrame([(t, *self.table_counts[t]) for t in LOAD_ORDER], OUTCOME_COUNTS)

    def rejects(self) -> DataFrame:
        """The reject log's rows."""
        return reject_log_frame({t: self.classified[t] for t in self.decided_now}, self.raw_columns)

    def fates(self, table: str) -> DataFrame:
        return loads.fates(self.classified[table], table)


def reject_log_frame(classified: dict[str, DataFrame], raw_columns: dict[str, list[str]]) -> DataFrame:
    """Rejected rows of all tables, stacked by column name, NULL where a feed lacks a column."""
    parts = [loads.rejects(classified[t], t, raw_columns[t]) for t in LOAD_ORDER if t in classified]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    for c in REJECT_LOG_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(*REJECT_LOG_COLUMNS)


def persist_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and read it back (cuts the lineage)."""
    write_table(df, path)
    return spark.read.parquet(path)


def classify_feeds(feeds: dict[str, DataFrame], stored: dict[str, DataFrame],
                   decide: Callable[[str, Callable[[], DataFrame]], DataFrame] = lambda table, classify: classify(),
                   tables: tuple[str, ...] = LOAD_ORDER) -> dict[str, DataFrame]:
    """Classify the feeds of ``tables`` in load order, children through their parents' key maps of this load.

    ``decide(table, classify)`` returns a table's classified rows. It may write what ``classify()`` gives before
    children use it, or return what was decided before.
    """
    out: dict[str, DataFrame] = {}

    def key_map(table: str) -> DataFrame:
        return loads.raw_id_key_map(out[table], table)

    steps = {
        "customers": lambda first: loads.classify_customers(feeds["customers"], stored["customers"], first),
        "products": lambda first: loads.classify_products(feeds["products"], stored["products"], first),
        "orders": lambda first: loads.classify_orders(feeds["orders"], key_map("customers"), first),
        "order_items": lambda first: loads.classify_order_items(feeds["order_items"], key_map("orders"), key_map("products"), first),
        "payments": lambda first: loads.classify_payments(feeds["payments"], key_map("orders"), first),
    }
    for table in tables:
        out[table] = decide(table, lambda: steps[table](next_id(stored[table])))
    return out


def write_reject_log(log: DataFrame, path: str) -> bool:
    """Write the reject log as a headered CSV folder, compressed by gzip; write nothing when there are no rejects."""
    if log.isEmpty():
        return False
    write_csv(log, path, compression="gzip")
    return True


def _counted(frame: DataFrame, path: str) -> tuple[DataFrame, tuple[int, int, int, int]]:
    """Write classified rows and count their outcomes on the way: all rows, inserted, existing and rejected."""
    seen = Observation()
    outcomes = [F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in (loads.INSERTED, loads.EXISTING, loads.REJECTED)]
    written = persist_table(frame.sparkSession, frame.observe(seen, F.count(F.lit(1)).alias("rows"), *outcomes), path)
    found = seen.get
    return written, (found["rows"], found[loads.INSERTED], found[loads.EXISTING], found[loads.REJECTED])


def stored_rows(classified: DataFrame, table: str, now: datetime | None = None) -> DataFrame:
    """The inserted rows of a classified feed as rows of the stored table."""
    if table == "products":
        return loads.product_rows(classified, now or loads.utc_now())
    return {"customers": loads.customer_rows, "orders": loads.order_rows, "order_items": loads.order_item_rows,
            "payments": loads.payment_rows}[table](classified)


class _Load:
    """Enters decided feeds into a store, one commit for each, and keeps the totals of orders up to date."""

    def __init__(self, store: Store, version: Version, ledger: Ledger, now: datetime | None):
        self.store, self.version, self.ledger, self.now = store, version, ledger, now

    def _commit(self, tables: dict[str, list[str]], ledger: Ledger) -> None:
        self.version = self.store.commit(self.version, tables, ledger)
        self.ledger = ledger

    def enter(self, table: str, classified: DataFrame) -> tuple[DataFrame, tuple[int, int, int, int]]:
        """Store a feed's inserted rows and its lines' fates; the written classified rows and their counts."""
        path = self.store.new_folder(f"loads/{table}")
        written, counts = _counted(classified, f"{path}/classified")
        added = {}
        if counts[1]:
            write_table(stored_rows(written, table, self.now), f"{path}/stored")
            added = {table: [*self.version.tables[table], f"{path}/stored"]}
        self._commit(added, self.ledger.enter(table, f"{path}/classified", totals_due=table == "order_items" and counts[1] > 0))
        return written, counts

    def update_totals(self) -> None:
        """Bring the totals of orders up to date with all stored lines, if this load stored any."""
        if self.ledger.totals_due:
            folder = self.store.new_folder("orders")
            lines, read = self.version.tables["order_items"], self.store.spark.read
            new = [path for path in lines if path not in self.version.totalled]
            earlier = [path for path in lines if path not in new]
            changes = persist_table(self.store.spark, changed_totals(
                self.store.located("orders", self.version).select("id", "total_amount", "_file"), read.parquet(*new), read.parquet(*earlier) if earlier else None), f"{folder}/changes")
            paths = self.store.merged("orders", self.version, changes, with_totals, f"{folder}/merged")
            self.version = self.store.commit(self.version, {"orders": paths}, Ledger(self.ledger.decided), lines)
            self.ledger = self.version.ledger


def decided_lines(store: Store, ledger: Ledger, table: str) -> DataFrame:
    """Every line of a loaded feed with its latest fate."""
    first, *later = (store.spark.read.parquet(path) for path in ledger.decided[table])
    for lines in later:
        first = first.join(lines.select("line_no"), "line_no", "left_anti").unionByName(lines)
    return first


def _run(feeds: dict[str, DataFrame], store: Store, version: Version, ledger: Ledger, now: datetime | None) -> RunResult:
    stored = {t: store.read(t, version) for t in LOAD_ORDER}
    result = RunResult(store, raw_columns={t: [c for c in feeds[t].columns if c != "line_no"] for t in LOAD_ORDER})
    load = _Load(store, version, ledger, now)

    def decide(table: str, classify: Callable[[], DataFrame]) -> DataFrame:
        if table in ledger.decided:
            lines = decided_lines(store, ledger, table)
            counted = loads.outcome_counts(lines, table).first()
            result.classified[table], result.table_counts[table] = lines, tuple(counted)[1:]
        else:
            result.classified[table], result.table_counts[table] = load.enter(table, classify())
            result.decided_now.append(table)
        if table == "order_items":
            load.update_totals()
        return result.classified[table]

    try:
        classify_feeds(feeds, stored, decide)
    finally:
        if result.decided_now:
            path = store.new_folder("loads/rejected_records")
            if write_reject_log(result.rejects(), path):
                result.reject_log_path = path
    return result


def run_etl(feeds: dict[str, DataFrame], store: Store, now: datetime | None = None) -> RunResult:
    """Load the five feeds into the store."""
    return _run(feeds, store, store.latest(), Ledger(), now)


def resume_etl(feeds: dict[str, DataFrame], store: Store, now: datetime | None = None) -> RunResult:
    """Finish the store's latest load, which stopped somewhere, over the same feeds.

    Feeds that it had decided keep their ids and fates. Over a finished load this adds nothing.
    """
    version = store.latest()
    return _run(feeds, store, version, version.ledger or Ledger(), now)


ORPHAN = "%(orphan FK)"


def _extended(known: DataFrame, more: DataFrame) -> DataFrame:
    """A key map with the raw ids that only another one has."""
    return known.unionByName(more.join(known.select("raw_id"), "raw_id", "left_anti"))


def retry_orphans(feeds: dict[str, DataFrame], store: Store) -> DataFrame:
    """Load the orders, lines and payments that the latest load rejected as orphans, where their parents are now found.

    A parent counts as found if its own feed row maps to a stored row by now, as customers do by email and products
    by title, or if it is an order loaded by this retry. Lines stored before count as earlier ones. Returns every
    orphan with its new fate: ``source_table``, ``line_no``, ``outcome``, ``stored_id`` and ``rejection_reason``.
    """
    version = store.latest()
    ledger = version.ledger
    lines = {t: decided_lines(store, ledger, t) for t in LOAD_ORDER}
    raw = {t: [c for c in feeds[t].columns if c != "line_no"] for t in LOAD_ORDER}
    orphans = {t: lines[t].where(F.col("rejection_reason").like(ORPHAN)).select("line_no", *raw[t])
               for t in ("orders", "order_items", "payments")}
    stored = {t: store.read(t, version) for t in LOAD_ORDER}
    maps = {t: loads.raw_id_key_map(lines[t], t) for t in ("customers", "products")}
    now_found = classify_feeds(feeds, stored, tables=("customers", "products"))
    for table in maps:
        known = now_found[table].where(F.col("outcome") == loads.EXISTING)
        maps[table] = _extended(maps[table], loads.raw_id_key_map(known, table))
    # Of orders with the same raw id, those of the first attempt keep it.
    for path in ledger.decided["orders"]:
        attempt = loads.raw_id_key_map(store.spark.read.parquet(path), "orders")
        maps["orders"] = _extended(maps["orders"], attempt) if "orders" in maps else attempt

    load, decided = _Load(store, version, ledger, None), {}
    inserted = {t: lines[t].where(F.col("outcome") == loads.INSERTED) for t in orphans}
    try:
        decided["orders"] = load.enter("orders", loads.classify_orders(
            orphans["orders"], maps["customers"], next_id(stored["orders"])))[0]
        maps["orders"] = _extended(maps["orders"], loads.raw_id_key_map(decided["orders"], "orders"))
        decided["order_items"] = load.enter("order_items", loads.classify_order_items(
            orphans["order_items"], maps["orders"], maps["products"], next_id(stored["order_items"]),
            inserted["order_items"].select("_order_id", "_product_id")))[0]
        load.update_totals()
        decided["payments"] = load.enter("payments", loads.classify_payments(
            orphans["payments"], maps["orders"], next_id(stored["payments"]), inserted["payments"].select(*loads.PAYMENT_KEY)))[0]
    finally:
        if decided:
            write_reject_log(reject_log_frame(decided, raw), store.new_folder("loads/rejected_records"))
    return feed_fates(decided)


def feed_fates(classified: dict[str, DataFrame]) -> DataFrame:
    """Every line of several feeds: ``source_table``, ``line_no``, ``outcome``, ``stored_id`` and ``rejection_reason``."""
    parts = [loads.fates(classified[t], t).select(
        F.lit(t).alias("source_table"), "line_no", "outcome", F.col(loads.ID_COLUMNS[t]).alias("stored_id"), "rejection_reason")
        for t in LOAD_ORDER if t in classified]
    return reduce(DataFrame.unionByName, parts)
