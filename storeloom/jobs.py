"""Every job as a function of ``(spark, folder)``.

``folder`` holds the store's Parquet datasets: the five raw feeds
(``customer_feed``, ``product_feed``, ``order_feed``, ``order_item_feed``,
``payment_feed``) and the five stored tables (``shop_customers``,
``shop_products``, ``shop_orders``, ``shop_order_items``, ``shop_payments``).
Each function returns the job's result as a DataFrame. Jobs that write
(loads into the store, exports, new table versions) write into a fresh run
folder under the session's shared folder (``spark.checkpoint.dir``) and never
into ``folder``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.plans import etl, feeds, loads, product_updates, report, sales, sketches, specs, store_ops, totals
from storeloom.operators.keys import next_id
from storeloom.operators.ordering import materialize
from storeloom.session import new_run_dir, shared_dir
from storeloom.streaming import aggregates as stream_aggregates
from storeloom.streaming import loads as stream_loads
from storeloom.sources.csv_io import read_csv_feed
from storeloom.sources.files import write_table
from storeloom.sources.store import Store
from storeloom.sources.tables import (FEED_TABLES, LOAD_ORDER, LOADED_WITH, STORE_TABLES, dataset_path, read_dataset, read_feed, read_store_table,
                                      store_layout)


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return feeds.stored_from_folder(spark, folder)


def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return feeds.feeds_from_folder(spark, folder)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_store_table(spark, folder, n) for n in names]


# --------------------------------------------------------------------------------- feeds


def parse_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer feed row with typed id, normalised email, address validity and UTC creation time."""
    return feeds.parse_customer_feed(read_feed(spark, folder, "customers"))


def parse_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every product feed row with trimmed title, blank brand as NULL, and typed numbers and times."""
    return feeds.parse_product_feed(read_feed(spark, folder, "products"))


def parse_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every order feed row with integer ids, UTC order date, normalised status and decimal total."""
    return feeds.parse_order_feed(read_feed(spark, folder, "orders"))


def parse_order_item_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every order-line feed row with integer ids and quantity and decimal price and discount."""
    return feeds.parse_order_item_feed(read_feed(spark, folder, "order_items"))


def parse_payment_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment feed row with integer ids, decimal amount, UTC date and normalised method."""
    return feeds.parse_payment_feed(read_feed(spark, folder, "payments"))


def feed_address_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The street, city, state, postal code and country of every valid JSON address in the customer feed."""
    return feeds.feed_address_fields(read_feed(spark, folder, "customers"))


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed column: rows, NULLs, blanks and values that do not read as the column's type."""
    return feeds.feed_quality_profile(_feeds(spark, folder))


def repeated_raw_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ids on several lines of a feed, with how many distinct row contents share them."""
    return feeds.repeated_raw_ids(_feeds(spark, folder))


def feed_email_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised emails shared by several customer feed lines or already stored, before loading."""
    return feeds.feed_email_conflicts(read_feed(spark, folder, "customers"),
                                      read_store_table(spark, folder, "customers"))


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order feed lines dated more than seven days before the latest order date on an earlier line."""
    return feeds.late_order_lines(read_feed(spark, folder, "orders"))


def approx_distinct_feed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct normalised feed emails and how many of them are already stored."""
    return sketches.approx_distinct_feed_emails(read_feed(spark, folder, "customers"),
                                                read_store_table(spark, folder, "customers"))


# --------------------------------------------------------------------------------- loads


def _classified(spark: SparkSession, folder: str, table: str, run_dir: str | None = None) -> DataFrame:
    """A feed's lines with their fates; in ``run_dir``, these and those of the feeds that decide them are written once."""
    def decide(name: str, classify) -> DataFrame:
        return etl.persist_table(spark, classify(), f"{run_dir}/classified/{name}") if run_dir else classify()

    return etl.classify_feeds(_feeds(spark, folder), _stored(spark, folder), decide, LOADED_WITH[table])[table]


def _load(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, str, DataFrame]:
    """Write one load's outcome into its own run folder.

    The run folder receives the classified lines, the inserted rows in the
    stored table's schema, the raw-id key map and the rejects as a CSV folder
    with the raw text and reason. Returns every feed line's fate, the run
    folder and the appended rows.
    """
    run_dir = new_run_dir(spark, f"load-{table}")
    written = _classified(spark, folder, table, run_dir)
    appended = _write_outcome(written, table, read_feed(spark, folder, table).columns, run_dir)
    return loads.fates(written, table), run_dir, appended


def _write_outcome(written: DataFrame, table: str, feed_columns: list[str], run_dir: str) -> DataFrame:
    """Write the stored rows, key map and rejects of classified lines; the stored rows."""
    appended = etl.persist_table(written.sparkSession, etl.stored_rows(written, table), f"{run_dir}/appended/{table}")
    if table in ("customers", "products", "orders"):
        write_table(loads.raw_id_key_map(written, table), f"{run_dir}/key_map")
    raw = [c for c in feed_columns if c != "line_no"]
    etl.write_reject_log(loads.rejects(written, table, raw), f"{run_dir}/rejected_records")
    return appended


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every customer feed line: inserted with a new id, existing (stored email) or rejected."""
    return _load(spark, folder, "customers")[0]


def load_customers_csv(spark: SparkSession, path: str, stored: DataFrame) -> DataFrame:
    """Load customers delivered as headered CSV files into ``stored``; the fate of every line."""
    run_dir = new_run_dir(spark, "load-customers-csv")
    feed = etl.persist_table(spark, read_csv_feed(spark, path, specs.CUSTOMERS.schema.names, run_dir), f"{run_dir}/feed")
    written = etl.persist_table(spark, loads.classify_customers(feed, stored, next_id(stored)), f"{run_dir}/classified/customers")
    _write_outcome(written, "customers", feed.columns, run_dir)
    return loads.fates(written, "customers")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every product feed line: inserted, existing (stored title) or rejected with a reason."""
    return _load(spark, folder, "products")[0]


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every order feed line, with the stored values of inserted orders."""
    return _load(spark, folder, "orders")[0]


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every order-line feed line, with the stored values of inserted lines.

    Inserted lines are appended to the run's copy of the lines, and every
    order with lines gets its total recomputed over all stored lines, written
    as a new version of the orders table.
    """
    fates, run_dir, appended = _load(spark, folder, "order_items")
    if not appended.isEmpty():
        orders, items = _tables(spark, folder, "orders", "order_items")
        new_orders = loads.order_rows(spark.read.parquet(f"{run_dir}/classified/orders"))
        write_table(totals.recompute_order_totals(orders.unionByName(new_orders), items.unionByName(appended)), f"{run_dir}/rewritten/orders")
    return fates


def load_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every payment feed line, with the stored values of inserted payments."""
    return _load(spark, folder, "payments")[0]


def customer_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer ids of the feed mapped to stored customer ids after the customer load."""
    return loads.raw_id_key_map(_classified(spark, folder, "customers"), "customers")


def product_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product ids of the feed mapped to stored product ids after the product load."""
    return loads.raw_id_key_map(_classified(spark, folder, "products"), "products")


def order_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order ids of the feed mapped to stored order ids after the order load."""
    return loads.raw_id_key_map(_classified(spark, folder, "orders"), "orders")


def new_store(spark: SparkSession, folder: str, name: str) -> Store:
    """A store of its own for one run of a job, beginning with the folder's stored tables."""
    return Store.create(spark, new_run_dir(spark, name), store_layout(folder))


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five feeds into a store and write the reject log; per-table outcome counts."""
    return etl.run_etl(_feeds(spark, folder), new_store(spark, folder, "run-etl")).counts()


def _classified_feeds(spark: SparkSession, folder: str, written: tuple[str, ...] = LOAD_ORDER) -> dict[str, DataFrame]:
    """The five classified feeds; those in ``written`` are written before the feeds that refer to them are decided."""
    run_dir = new_run_dir(spark, "classify-feeds")

    def decide(table: str, classify: Callable[[], DataFrame]) -> DataFrame:
        return etl.persist_table(spark, classify(), f"{run_dir}/{table}") if table in written else classify()

    return etl.classify_feeds(_feeds(spark, folder), _stored(spark, folder), decide)


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """The loads' reject log, written as a CSV folder of its own run and returned."""
    classified = _classified_feeds(spark, folder)
    raw = {t: [c for c in frame.columns if c != "line_no"] for t, frame in _feeds(spark, folder).items()}
    log = etl.reject_log_frame(classified, raw)
    etl.write_reject_log(log, f"{new_run_dir(spark, 'reject-log')}/rejected_records")
    return log


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines of the loads per source table and exact reason."""
    # Lines and payments are read once, for the counts, and no feed refers to them.
    classified = _classified_feeds(spark, folder, ("customers", "products", "orders"))
    raw = {t: [c for c in frame.columns if c != "line_no"] for t, frame in _feeds(spark, folder).items()}
    return (etl.reject_log_frame(classified, raw).groupBy("source_table", "rejection_reason")
            .agg(F.count(F.lit(1)).alias("rejected")))


def rerun_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same feeds a second time into the store that the first load left; the second run's counts."""
    store = new_store(spark, folder, "rerun-etl")
    etl.run_etl(_feeds(spark, folder), store)
    return etl.run_etl(_feeds(spark, folder), store).counts()


def retry_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five feeds, then the rejected children whose parents can be found by now; every such child's new fate."""
    store = new_store(spark, folder, "retry-orphans")
    etl.run_etl(_feeds(spark, folder), store)
    return etl.retry_orphans(_feeds(spark, folder), store)


def load_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five feeds into a store, then write the sales report from that store; the document's lines."""
    store = new_store(spark, folder, "load-and-report")
    etl.run_etl(_feeds(spark, folder), store)
    return report_store(spark, store.place)


def load_csv_feeds(places: dict[str, str], store: Store) -> DataFrame:
    """Load the five feeds from headered CSV files into ``store``; every record's fate.

    ``places`` has a file or folder for each table. The text is read once and its numbered
    lines are kept in the store, so that positions are settled before the rules run.
    """
    delivered = store.new_folder("deliveries")
    kept = {table: read_csv_feed(store.spark, place, specs.SPECS[table].schema.names, f"{delivered}/{table}")
            for table, place in places.items()}
    run = etl.run_etl(kept, store)
    return etl.feed_fates(run.classified).withColumnRenamed("line_no", "position")


def update_products(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored products up to date from the product feed; the products after the update."""
    store = new_store(spark, folder, "update-products")
    product_updates.update_products(read_feed(spark, folder, "products"), store)
    return store.read("products")


# --------------------------------------------------------------------------------- reports


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per product category over non-cancelled orders, largest first."""
    return sales.revenue_by_category(*_tables(spark, folder, "products", "orders", "order_items"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The five stored customers with the highest net spend over non-cancelled orders."""
    return sales.top_customers(*_tables(spark, folder, "customers", "orders", "order_items"))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status over all orders, with the coarse status group, most frequent first."""
    return sales.orders_by_status(read_store_table(spark, folder, "orders"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per UTC month with the previous month's revenue and the change."""
    return sales.monthly_revenue(*_tables(spark, folder, "orders", "order_items"))


def monthly_revenue_local(spark: SparkSession, folder: str, zone: str = "+05:00") -> DataFrame:
    """Month-over-month revenue with months cut in the store's business time zone."""
    return sales.monthly_revenue(*_tables(spark, folder, "orders", "order_items"), zone=zone)


def _write_report(tables: list[DataFrame], path: str) -> DataFrame:
    lines = materialize(report.sales_report_lines(*tables))
    report.write_sales_report(lines.sparkSession, lines, path)
    return lines


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four sales reports as one sectioned CSV document, written as one file; its lines."""
    return _write_report(_tables(spark, folder, "customers", "products", "orders", "order_items"),
                         f"{shared_dir(spark)}/storeloom-reports/weekly_sales_report.csv")


def report_store(spark: SparkSession, place: str) -> DataFrame:
    """The sales report over the store at ``place``, written there as ``reports/weekly_sales_report.csv``; its lines."""
    store = Store(spark, place)
    version = store.latest()
    return _write_report([store.read(table, version) for table in ("customers", "products", "orders", "order_items")],
                         f"{place}/reports/weekly_sales_report.csv")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id's net total over its stored lines, rounded once."""
    return totals.order_totals(read_store_table(spark, folder, "order_items"))


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id's invoice-style total: every line rounded, then summed."""
    return totals.invoice_totals(read_store_table(spark, folder, "order_items"))


def rounding_mismatch_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose rounded-once total differs from the invoice-style total."""
    return totals.rounding_mismatch_orders(read_store_table(spark, folder, "order_items"))


def recompute_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """A new version of the orders table with totals recomputed from the lines, written and returned."""
    orders, items = _tables(spark, folder, "orders", "order_items")
    path = f"{new_run_dir(spark, 'recompute-totals')}/orders"
    totals.recompute_order_totals(orders, items).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored_total_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total disagrees with the rounded total of their lines."""
    return totals.stored_total_drift(*_tables(spark, folder, "orders", "order_items"))


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with sale lines and net revenue per Monday-to-Sunday UTC week."""
    return sales.weekly_revenue(*_tables(spark, folder, "orders", "order_items"))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with sale lines and net revenue per UTC day."""
    return sales.daily_revenue(*_tables(spark, folder, "orders", "order_items"))


def monthly_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, net revenue and average order value per UTC month."""
    return sales.monthly_order_value(*_tables(spark, folder, "orders", "order_items"))


def category_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month net revenue change within each product category."""
    return sales.category_monthly_change(*_tables(spark, folder, "products", "orders", "order_items"))


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per product category and UTC month."""
    return sales.revenue_by_category_month(*_tables(spark, folder, "products", "orders", "order_items"))


def revenue_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and units per brand, products without a brand as one group."""
    return sales.revenue_by_brand(*_tables(spark, folder, "products", "orders", "order_items"))


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's net revenue and its share of all counted revenue."""
    return sales.category_revenue_share(*_tables(spark, folder, "products", "orders", "order_items"))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, order count and first and last order date per stored customer with sales."""
    return sales.customer_spend(*_tables(spark, folder, "customers", "orders", "order_items"))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units, distinct orders and net revenue per stored product sold."""
    return sales.product_sales(*_tables(spark, folder, "products", "orders", "order_items"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest net revenue, ranked."""
    return sales.top_products(*_tables(spark, folder, "products", "orders", "order_items"))


def top_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-spending customers of each UTC month."""
    return sales.top_customers_per_month(*_tables(spark, folder, "customers", "orders", "order_items"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers and revenue by first-purchase month and months since it."""
    return sales.customer_cohorts(*_tables(spark, folder, "orders", "order_items"))


def monthly_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per UTC month and status."""
    return sales.monthly_orders_by_status(read_store_table(spark, folder, "orders"))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and amount per UTC month of payment and method."""
    return sales.payment_method_mix(read_store_table(spark, folder, "payments"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: rounded line total, amount paid, payment count and balance."""
    return sales.payment_reconciliation(*_tables(spark, folder, "orders", "order_items", "payments"))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cancelled orders without a payment, with their line total."""
    return sales.unpaid_orders(*_tables(spark, folder, "orders", "order_items", "payments"))


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that no order line refers to."""
    return sales.orders_without_items(*_tables(spark, folder, "orders", "order_items"))


def late_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments made more than seven days after their order."""
    return sales.late_payments(*_tables(spark, folder, "orders", "payments"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying customers per UTC month."""
    return sketches.approx_distinct_customers_by_month(*_tables(spark, folder, "orders", "order_items"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month: order count and approximate median, 90th and 99th percentile order value."""
    return sketches.approx_order_value_quantiles(*_tables(spark, folder, "orders", "order_items"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least 1% of all order lines, with their line counts."""
    return sketches.approx_top_products(read_store_table(spark, folder, "order_items"))


# --------------------------------------------------------------------------------- store upkeep


def create_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five empty typed store tables and their constraints; their declared columns."""
    return store_ops.create_store_tables(spark, _stored(spark, folder), new_run_dir(spark, "create-tables"))


def stored_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of every declared constraint of the five stored tables."""
    return store_ops.stored_constraint_audit(_stored(spark, folder))


def deletion_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """For every customer, product and order: rows that forbid deleting it."""
    return store_ops.deletion_blockers(_stored(spark, folder))


def purge_cancelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Delete old unpaid cancelled orders with their lines as new table versions; each candidate's outcome."""
    orders, items, payments = _tables(spark, folder, "orders", "order_items", "payments")
    return store_ops.purge_cancelled_orders(spark, orders, items, payments, new_run_dir(spark, "purge"))


def refresh_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-derived availability of every product next to the stored one."""
    return store_ops.refresh_availability(read_store_table(spark, folder, "products"))


def payment_basis_sample(spark: SparkSession, folder: str) -> DataFrame:
    """All non-cancelled orders and about 30% of cancelled ones, chosen by order-id hash."""
    return store_ops.payment_basis_sample(read_store_table(spark, folder, "orders"))


def export_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers written as a CSV in the raw feed's text form; the text rows."""
    text = store_ops.customers_as_feed_text(read_store_table(spark, folder, "customers"))
    return store_ops.export_csv(text, f"{new_run_dir(spark, 'export-customers')}/customers_raw")


def export_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders written as a CSV in the raw feed's text form; the text rows."""
    text = store_ops.orders_as_feed_text(read_store_table(spark, folder, "orders"))
    return store_ops.export_csv(text, f"{new_run_dir(spark, 'export-orders')}/orders_raw")


def export_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stored products written as a CSV in the raw feed's text form; the text rows."""
    text = store_ops.as_feed_text(read_store_table(spark, folder, "products"), "products")
    return store_ops.export_csv(text, f"{new_run_dir(spark, 'export-products')}/products_raw")


def export_order_items_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stored order lines written as a CSV in the raw feed's text form; the text rows."""
    text = store_ops.as_feed_text(read_store_table(spark, folder, "order_items"), "order_items")
    return store_ops.export_csv(text, f"{new_run_dir(spark, 'export-order-items')}/order_items_raw")


def export_payments_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payments written as a CSV in the raw feed's text form; the text rows."""
    text = store_ops.as_feed_text(read_store_table(spark, folder, "payments"), "payments")
    return store_ops.export_csv(text, f"{new_run_dir(spark, 'export-payments')}/payments_raw")



# --------------------------------------------------------------------------------- streams


def _stream_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A dataset as a file stream; it is one Parquet file or a folder of them."""
    stored, path = read_dataset(spark, folder, name), dataset_path(folder, name)
    one_file = stored.inputFiles()[0].endswith(f"/{name}.parquet")
    # A file stream takes a folder or a pattern, not the path of a single file.
    return spark.readStream.schema(stored.schema).parquet(f"{path[:-1]}*" if one_file else path)


def _stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _stream_dataset(spark, folder, STORE_TABLES[table])


def _stream_fates(spark: SparkSession, folder: str, table: str, arrivals: DataFrame | None, classifier, rows,
                  needs_history: bool = True) -> DataFrame:
    """Without ``arrivals``, all lines that the folder's feed has now arrive at once."""
    if arrivals is None:
        arrivals = _stream_dataset(spark, folder, FEED_TABLES[table])
    run_dir = new_run_dir(spark, f"stream-{table}")
    raw = [c for c in arrivals.columns if c != "line_no"]
    stream_loads.stream_load(arrivals, table, classifier, rows, next_id(read_store_table(spark, folder, table)),
                             f"{run_dir}/out", f"{run_dir}/checkpoint", raw, needs_history)
    return loads.fates(stream_loads.classified_output(spark, f"{run_dir}/out"), table)


def stream_load_customers(spark: SparkSession, folder: str, arrivals: DataFrame | None = None) -> DataFrame:
    """Load customers from a stream of feed lines in line order; every line's fate."""
    classifier = stream_loads.customer_classifier(read_store_table(spark, folder, "customers"))
    return _stream_fates(spark, folder, "customers", arrivals, classifier, loads.customer_rows)


def stream_load_orders(spark: SparkSession, folder: str, arrivals: DataFrame | None = None) -> DataFrame:
    """Load orders from a stream of feed lines in line order, against the customer key map; every line's fate."""
    customer_map = materialize(loads.raw_id_key_map(_classified(spark, folder, "customers"), "customers"))
    return _stream_fates(spark, folder, "orders", arrivals, stream_loads.order_classifier(customer_map), loads.order_rows,
                         needs_history=False)


def stream_load_payments(spark: SparkSession, folder: str, arrivals: DataFrame | None = None) -> DataFrame:
    """Load payments from a stream of feed lines in line order, repeats of accepted ones rejected; every line's fate."""
    order_map = materialize(loads.raw_id_key_map(_classified(spark, folder, "orders"), "orders"))
    return _stream_fates(spark, folder, "payments", arrivals, stream_loads.payment_classifier(order_map), loads.payment_rows)


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running net revenue per UTC month as order lines stream in; the final table."""
    run_dir = new_run_dir(spark, "stream-monthly-revenue")
    lines = _stream_table(spark, folder, "order_items")
    stream_aggregates.running_monthly_revenue(lines, read_store_table(spark, folder, "orders"),
                                              f"{run_dir}/out", f"{run_dir}/checkpoint")
    return stream_aggregates.latest_result(spark, f"{run_dir}/out")


def stream_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running orders per status as orders stream in; the final table."""
    run_dir = new_run_dir(spark, "stream-status-counts")
    orders = _stream_table(spark, folder, "orders")
    stream_aggregates.running_status_counts(orders, f"{run_dir}/out", f"{run_dir}/checkpoint")
    return stream_aggregates.latest_result(spark, f"{run_dir}/out")
