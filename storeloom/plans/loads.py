"""The five loads: validate a raw feed, decide each row's fate, and shape the rows to store.

Every load follows the same plan:

1. From the feed take only what decides a row's fate: its line number, its keys,
   and whether its own values are sound. Natural keys are looked up in the store
   (emails, titles) and foreign keys in the parents' key maps of the same run.
2. "First valid row wins" rules (one row per email, per payment, per
   ``(order, product)``) are decided among these narrow rows, for lines and payments
   in the tasks that look up their orders, and those to insert
   are numbered consecutively after the highest stored id, in line order.
3. The feed is read once more and gets the decisions by line number. Only here do
   whole rows move, as raw text, which is typed again after that. The table's
   rules, applied in order, name the first reason that holds.

The result of a load is a *classified* frame holding every feed row with its
outcome (``inserted``, ``existing`` or ``rejected``), the stored id, the
reason and the typed values. The fates, the rows to append, the rejects and
the key map are all projections of that one frame. Orders, lines and payments
keep their raw text only where one of these needs it, and typed values only if
they are inserted.

Key maps only cover the current run: a child pointing at a stored parent
that is not in this run's feed is an orphan. Re-running a load over the same
feed reuses customers and products by email and title but inserts orders,
lines and payments again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.functions.parse import is_json_object, parse_decimal, parse_integer, parse_timestamp
from storeloom.functions.status import ORDER_STATUSES, PAYMENT_METHODS, availability_status
from storeloom.functions.text import is_blank, normalize_lower, quoted_reason, shown, strip_space
from storeloom.operators.dedup import content_keys, first_claim, first_in_place, mark_repeats
from storeloom.operators.keys import key_map, lookup_existing, resolve, sent_whole
from storeloom.operators.ordering import join_numbered, materialize
from storeloom.operators.rules import first_failure
from storeloom.plans import specs

INSERTED, EXISTING, REJECTED = "inserted", "existing", "rejected"

# Reasons that do not embed a value, as they appear in the reject log.
EXACT_DUPLICATE = "exact duplicate row"
DUPLICATE_EMAIL = "duplicate email (violates UNIQUE constraint)"
NEGATIVE_PRICE = "negative price violates CHECK constraint"
QUANTITY_NOT_POSITIVE = "quantity must be > 0  (CHECK constraint)"
IDS_NOT_NUMERIC = "order_id or product_id is not numeric"
DUPLICATE_ORDER_PRODUCT = "constraint violated: unique (order_id, product_id)"
DUPLICATE_PAYMENT = "duplicate payment row"
AMOUNT_NOT_POSITIVE = "amount must be > 0 (CHECK constraint)"

ID_COLUMNS = {"customers": "customer_id", "products": "product_id", "orders": "order_id",
              "order_items": "order_item_id", "payments": "payment_id"}


def _raw_columns(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c != "line_no"]


def _violated(column: str) -> str:
    return f"constraint violated: {column}"


def _orphan(column: str, shown_value: Column) -> Column:
    return F.concat(F.lit(f"{column} "), shown_value, F.lit(" does not exist or was rejected (orphan FK)"))


def _decide(df: DataFrame, branches: list[tuple[Column, str, Column | None]]) -> DataFrame:
    """Set ``outcome`` and ``rejection_reason`` from ordered ``(condition, outcome, reason)`` branches;
    rows matching none are inserted."""
    outcome = None
    reason = None
    for condition, result, why in branches:
        holds = F.coalesce(condition, F.lit(False))
        why_col = F.lit(None).cast("string") if why is None else why
        outcome = F.when(holds, F.lit(result)) if outcome is None else outcome.when(holds, F.lit(result))
        reason = F.when(holds, why_col) if reason is None else reason.when(holds, why_col)
    return (df.withColumn("outcome", outcome.otherwise(F.lit(INSERTED)))
            .withColumn("rejection_reason", reason))


def _is_first(claim: str) -> Column:
    return F.col(claim).isNull() | (F.col(claim) >= F.col("line_no"))


def _sound(*rules: Column) -> Column:
    """Whether none of the columns names a reason."""
    return F.coalesce(*rules).isNull()


def _if_refused(id_col: str, **reasons: Column) -> dict[str, Column]:
    """The reasons as columns, looked for only in rows that got no new id: the others passed every rule."""
    return {name: F.when(F.col(id_col).isNull(), reason) for name, reason in reasons.items()}


def _needed(classified: DataFrame, raw: list[str], kept: tuple[str, ...], typed: list[str], id_col: str) -> DataFrame:
    """Classified lines with ``raw`` text only where rejected and ``typed`` values only where inserted.

    Columns in ``kept`` keep their text in all lines.
    """
    rejected = F.col("outcome") == REJECTED
    return classified.select("line_no", *(F.col(c) if c in kept else F.when(rejected, F.col(c)).alias(c) for c in raw),
                             *(F.when(~rejected, F.col(c)).alias(c) for c in typed), id_col, "outcome", "rejection_reason")


# ---------------------------------------------------------------------------------------------
# customers


def classify_customers(feed: DataFrame, stored_customers: DataFrame, first_id: int,
                       earlier_lines: DataFrame | None = None, earlier_emails: DataFrame | None = None) -> DataFrame:
    """Every customer feed row with its outcome, ``customer_id`` and reason.

    Rules, first match wins: exact duplicate of an earlier line; blank name;
    blank email; no ``@``; email already stored (``existing``, its id); email
    claimed by an earlier inserted row; phone over 20 characters; name over
    100 characters, address not a JSON object, created_at not a timestamp.

    When the feed arrives in parts, ``earlier_lines`` holds the content keys of
    the earlier parts' lines and ``earlier_emails`` (column ``_email``) the emails
    their inserted rows claimed; ``first_id`` then continues after the ids
    those parts issued.
    """
    typed = {"_email": normalize_lower(F.col("email")), "_created_at": parse_timestamp(F.col("created_at"))}
    required = first_failure([
        (is_blank(F.col("name")), "missing required field: name"),
        (is_blank(F.col("email")), "missing required field: email"),
        (~F.col("_email").contains("@"), "invalid email format"),
    ])
    own = first_failure([
        (F.length("phone") > specs.CUSTOMERS.max_length["phone"],
         F.concat(F.lit("phone exceeds VARCHAR(20) limit: '"), F.col("phone"), F.lit("'"))),
        (F.length("name") > specs.CUSTOMERS.max_length["name"], _violated("name")),
        (F.col("address").isNotNull() & ~is_json_object(F.col("address")), _violated("address")),
        (F.col("_created_at").isNull(), _violated("created_at")),
    ])
    keys = feed.withColumns(typed).select("line_no", *content_keys(_raw_columns(feed)), F.when(required.isNull(), F.col("_email")).alias("_email"),
                        _sound(required, own).alias("_sound"))
    keys = materialize(lookup_existing(keys, "_email", stored_customers, normalize_lower(F.col("email")), "id", "_existing_id"))
    # Repeats of a sound row are sound too, but never the first to claim its email.
    eligible = F.col("_sound") & F.col("_existing_id").isNull()
    decided = first_claim(mark_repeats(keys, "line_no", "_repeat", earlier_lines), ["_email"], "line_no", eligible, "_claim",
                          earlier_emails)
    f = join_numbered(feed, decided.select("line_no", "_existing_id", "_repeat", "_claim", eligible.alias("_eligible")), "line_no",
                      first_id, "_new_id", where=F.col("_eligible") & ~F.col("_repeat") & _is_first("_claim"))
    f = _decide(f.withColumns(typed).withColumns(_if_refused("_new_id", _required=required, _own=own)), [
        (F.col("_repeat"), REJECTED, F.lit(EXACT_DUPLICATE)),
        (F.col("_required").isNotNull(), REJECTED, F.col("_required")),
        (F.col("_existing_id").isNotNull(), EXISTING, None),
        (F.col("_claim") < F.col("line_no"), REJECTED, F.lit(DUPLICATE_EMAIL)),
        (F.col("_own").isNotNull(), REJECTED, F.col("_own")),
    ])
    return (f.withColumn("customer_id", F.coalesce("_new_id", F.when(F.col("outcome") == EXISTING, F.col("_existing_id"))))
            .drop("_eligible", "_existing_id", "_repeat", "_claim", "_new_id", "_required", "_own"))


def customer_rows(classified: DataFrame) -> DataFrame:
    """Inserted customers as stored rows: normalised email, name as given."""
    rows = classified.where(F.col("outcome") == INSERTED).select(
        F.col("customer_id").alias("id"), "name", F.col("_email").alias("email"), "phone", "address",
        F.col("_created_at").alias("created_at"))
    return specs.conform(rows, specs.CUSTOMERS)


# ---------------------------------------------------------------------------------------------
# products


def classify_products(feed: DataFrame, stored_products: DataFrame, first_id: int) -> DataFrame:
    """Every product feed row with its outcome, ``product_id`` and reason.

    Rules: blank title; trimmed title already stored, case-sensitive
    (``existing``, highest such id); price missing or not a number; negative
    price; then the first failing column constraint. Repeated new titles are
    all inserted.
    """
    typed = {"_title": strip_space(F.col("title")),
             "_price": parse_decimal(F.col("price"), 10, 2),
             "_discount": parse_decimal(F.col("discount_percentage"), 5, 2),
             "_stock": parse_integer(F.col("stock_quantity"), "int"),
             "_rating": parse_decimal(F.col("rating"), 3, 2),
             "_min_qty": parse_integer(F.col("minimum_order_quantity"), "int"),
             "_created_at": parse_timestamp(F.col("created_at"))}
    own = first_failure([
        (F.col("_price").isNull(), quoted_reason("price missing or non-numeric (raw: '", F.col("price"), "')")),
        (F.col("_price") < 0, NEGATIVE_PRICE),
        (F.length("_title") > specs.PRODUCTS.max_length["title"], _violated("title")),
        (is_blank(F.col("category")), _violated("category")),
        (F.col("_discount").isNull() | ~F.col("_discount").between(0, 100), _violated("discount_percentage")),
        (F.col("_stock").isNull() | (F.col("_stock") < 0), _violated("stock_quantity")),
        (~is_blank(F.col("rating")) & (F.col("_rating").isNull() | ~F.col("_rating").between(0, 5)),
         _violated("rating")),
        (~is_blank(F.col("minimum_order_quantity")) & (F.col("_min_qty").isNull() | (F.col("_min_qty") <= 0)),
         _violated("minimum_order_quantity")),
        (F.col("_created_at").isNull(), _violated("created_at")),
    ])
    keys = feed.withColumns(typed).select("line_no", "_title", (_sound(own) & ~is_blank(F.col("title"))).alias("_sound"))
    found = lookup_existing(keys, "_title", stored_products, strip_space(F.col("title")), "id", "_existing_id")
    f = join_numbered(feed, found.select("line_no", "_existing_id", "_sound"), "line_no", first_id, "_new_id",
                      where=F.col("_sound") & F.col("_existing_id").isNull())
    f = _decide(f.withColumns(typed).withColumns(_if_refused("_new_id", _own=own)), [
        (is_blank(F.col("title")), REJECTED, F.lit("missing required field: title")),
        (F.col("_existing_id").isNotNull(), EXISTING, None),
        (F.col("_own").isNotNull(), REJECTED, F.col("_own")),
    ])
    return f.withColumn("product_id", F.coalesce("_new_id", F.when(F.col("outcome") == EXISTING, F.col("_existing_id"))))


def product_rows(classified: DataFrame, now: datetime) -> DataFrame:
    """Inserted products as stored rows, availability derived from stock, blank brand as NULL."""
    rows = classified.where(F.col("outcome") == INSERTED).select(
        F.col("product_id").alias("id"), F.col("_title").alias("title"), "description", "category",
        F.when(~is_blank(F.col("brand")), F.col("brand")).alias("brand"), F.col("_price").alias("price"),
        F.col("_discount").alias("discount_percentage"), F.col("_stock").alias("stock_quantity"),
        F.col("_rating").alias("rating"), availability_status(F.col("_stock")).alias("availability_status"),
        F.col("_min_qty").alias("minimum_order_quantity"), F.col("_created_at").alias("created_at"),
        F.lit(now).cast("timestamp").alias("updated_at"))
    return specs.conform(rows, specs.PRODUCTS)


# ---------------------------------------------------------------------------------------------
# orders


def classify_orders(feed: DataFrame, customer_map: DataFrame, first_id: int) -> DataFrame:
    """Every order feed row with its outcome, stored ``order_id`` and reason.

    Rules: blank customer id; customer id not an integer; status not allowed;
    customer not in this run's key map; order date not a timestamp. Inserted
    orders get the mapped customer, the normalised status and a zero total.
    """
    typed = {"_customer_raw": parse_integer(F.col("customer_id")), "_status": normalize_lower(F.col("status")),
             "_order_date": parse_timestamp(F.col("order_date"))}
    first = first_failure([
        (is_blank(F.col("customer_id")), "missing required field: customer_id"),
        (F.col("_customer_raw").isNull(),
         F.concat(F.lit("customer_id not numeric:'"), F.col("customer_id"), F.lit("'"))),
        (~F.coalesce(F.col("_status").isin(*ORDER_STATUSES), F.lit(False)),
         quoted_reason("invalid status value: '", F.col("_status"))),
    ])
    last = first_failure([(F.col("_order_date").isNull(), _violated("order_date"))])
    keys = resolve(feed.withColumns(typed).select("line_no", "_customer_raw", _sound(first, last).alias("_sound")), "_customer_raw", customer_map,
                   "raw_id", "customer_id", "_customer_id")
    f = join_numbered(feed, keys.select("line_no", "_customer_id", "_sound"), "line_no", first_id, "order_id",
                      where=F.col("_sound") & F.col("_customer_id").isNotNull())
    f = _decide(f.withColumns(typed).withColumns(_if_refused("order_id", _first=first, _last=last)), [
        (F.col("_first").isNotNull(), REJECTED, F.col("_first")),
        (F.col("_customer_id").isNull(), REJECTED, _orphan("customer_id", F.col("_customer_raw").cast("string"))),
        (F.col("_last").isNotNull(), REJECTED, F.col("_last")),
    ])
    # Later feeds refer to orders by their raw id.
    return _needed(f, _raw_columns(feed), ("id",), ["_customer_id", "_order_date", "_status"], "order_id")


def order_fates(classified: DataFrame) -> DataFrame:
    ok = F.col("outcome") == INSERTED
    return classified.select(
        "line_no", "outcome", "order_id",
        F.when(ok, F.col("_customer_id")).alias("customer_id"),
        F.when(ok, F.col("_order_date")).alias("order_date"),
        F.when(ok, F.col("_status")).alias("status"),
        F.when(ok, F.lit(0).cast("decimal(10,2)")).alias("total_amount"),
        "rejection_reason")


def order_rows(classified: DataFrame) -> DataFrame:
    """Inserted orders as stored rows, with a zero total until lines are loaded."""
    rows = order_fates(classified).where(F.col("outcome") == INSERTED).select(
        F.col("order_id").alias("id"), "customer_id", "order_date", "status", "total_amount")
    return specs.conform(rows, specs.ORDERS)


# ---------------------------------------------------------------------------------------------
# order lines


def _first_of_order(keys: DataFrame, order_map: DataFrame, within: Sequence[str], eligible: Column, earlier: DataFrame | None,
                    earlier_key: Sequence[str]) -> DataFrame:
    """Add the mapped ``_order_id``, and whether a row is ``_new`` or a ``_repeat``: the first or a later eligible one of its key.

    The key is the raw order id and ``within``. Rows move once, by order, for both. ``earlier`` has the ``earlier_key`` of
    rows inserted before.
    """
    # Lines without an order match none, so they need not meet in one task.
    keys = keys.withColumn("_place", F.coalesce("_order_raw", "line_no"))
    orders = order_map.select(F.col("raw_id").alias("_place"), F.col("order_id").alias("_mapped"))
    keys = keys.join(orders, "_place", "left").withColumn("_order_id", F.when(F.col("_order_raw").isNotNull(), F.col("_mapped"))).drop("_mapped")
    if earlier is None:
        decided = first_in_place(keys, ["_place", *within], "line_no", eligible, "_claim")
    else:
        decided = first_claim(materialize(keys), earlier_key, "line_no", eligible, "_claim", earlier)
    repeat = F.coalesce(eligible & (F.col("_claim") < F.col("line_no")), F.lit(False))
    return decided.withColumn("_repeat", repeat).withColumn("_new", eligible & ~F.col("_repeat"))


def classify_order_items(feed: DataFrame, order_map: DataFrame, product_map: DataFrame,
                         first_id: int, earlier_pairs: DataFrame | None = None) -> DataFrame:
    """Every order-line feed row with its outcome, ``order_item_id`` and reason.

    Rules: quantity not an integer; quantity not positive; an id present but
    not an integer; order not mapped; product not mapped; unit price not a
    number >= 0; discount outside 0..100; the same mapped (order, product) as
    an earlier inserted line.

    When the feed arrives in parts, ``earlier_pairs`` holds the stored orders and
    products (``_order_id``, ``_product_id``) of lines inserted from earlier parts.
    """
    typed = {"_quantity": parse_integer(F.col("quantity"), "int"),
             "_order_raw": parse_integer(F.col("order_id")),
             "_product_raw": parse_integer(F.col("product_id")),
             "_unit_price": parse_decimal(F.col("unit_price"), 10, 2),
             "_discount": parse_decimal(F.col("discount_percentage"), 5, 2)}
    first = first_failure([
        (F.col("_quantity").isNull(), quoted_reason("quantity not an integer: '", F.col("quantity"))),
        (F.col("_quantity") <= 0, QUANTITY_NOT_POSITIVE),
        ((F.col("order_id").isNotNull() & F.col("_order_raw").isNull())
         | (F.col("product_id").isNotNull() & F.col("_product_raw").isNull()), IDS_NOT_NUMERIC),
    ])
    last = first_failure([
        (F.col("_unit_price").isNull() | (F.col("_unit_price") < 0), _violated("unit_price")),
        (F.col("_discount").isNull() | ~F.col("_discount").between(0, 100), _violated("discount_percentage")),
    ])
    keys = feed.withColumns(typed).select("line_no", "_order_raw", "_product_raw", _sound(first, last).alias("_sound"))
    keys = resolve(keys, "_product_raw", sent_whole(product_map), "raw_id", "product_id", "_product_id").drop("_product_raw")
    eligible = F.col("_sound") & F.col("_order_id").isNotNull() & F.col("_product_id").isNotNull()
    decided = _first_of_order(keys, order_map, ["_product_id"], eligible, earlier_pairs, ["_order_id", "_product_id"])
    f = join_numbered(feed, decided.select("line_no", "_order_id", "_product_id", "_repeat", "_new"), "line_no", first_id, "order_item_id",
                      where=F.col("_new"))
    f = _decide(f.withColumns(typed).withColumns(_if_refused("order_item_id", _first=first, _last=last)), [
        (F.col("_first").isNotNull(), REJECTED, F.col("_first")),
        (F.col("_order_id").isNull(), REJECTED, _orphan("order_id", shown(F.col("order_id")))),
        (F.col("_product_id").isNull(), REJECTED, _orphan("product_id", shown(F.col("product_id")))),
        (F.col("_last").isNotNull(), REJECTED, F.col("_last")),
        (F.col("_repeat"), REJECTED, F.lit(DUPLICATE_ORDER_PRODUCT)),
    ])
    return _needed(f, _raw_columns(feed), (), ["_order_id", "_product_id", "_quantity", "_unit_price", "_discount"], "order_item_id")


def order_item_fates(classified: DataFrame) -> DataFrame:
    ok = F.col("outcome") == INSERTED
    return classified.select(
        "line_no", "outcome", "order_item_id",
        F.when(ok, F.col("_order_id")).alias("order_id"), F.when(ok, F.col("_product_id")).alias("product_id"),
        F.when(ok, F.col("_quantity")).alias("quantity"), F.when(ok, F.col("_unit_price")).alias("unit_price"),
        F.when(ok, F.col("_discount")).alias("discount_percentage"), "rejection_reason")


def order_item_rows(classified: DataFrame) -> DataFrame:
    rows = order_item_fates(classified).where(F.col("outcome") == INSERTED).select(
        F.col("order_item_id").alias("id"), "order_id", "product_id", "quantity", "unit_price",
        "discount_percentage")
    return specs.conform(rows, specs.ORDER_ITEMS)


# ---------------------------------------------------------------------------------------------
# payments


PAYMENT_KEY = ("_order_raw", "_amount", "method", "payment_date")


def classify_payments(feed: DataFrame, order_map: DataFrame, first_id: int,
                      earlier_payments: DataFrame | None = None) -> DataFrame:
    """Every payment feed row with its outcome, ``payment_id`` and reason.

    Rules: repeat of an earlier inserted payment (same order id and amount as
    numbers, identical raw method and date); amount missing or not a number;
    amount not positive; method not allowed; order id not an integer; order
    not mapped; payment date not a timestamp.

    When the feed arrives in parts, ``earlier_payments`` holds the
    ``PAYMENT_KEY`` columns of payments inserted from earlier parts.
    """
    typed = {"_amount": parse_decimal(F.col("amount"), 10, 2),
             "_method": normalize_lower(F.col("method")),
             "_order_raw": parse_integer(F.col("order_id")),
             "_paid_at": parse_timestamp(F.col("payment_date"))}
    first = first_failure([
        (F.col("_amount").isNull(), quoted_reason("amount missing or non-numeric (raw: '", F.col("amount"), "')")),
        (F.col("_amount") <= 0, AMOUNT_NOT_POSITIVE),
        (~F.coalesce(F.col("_method").isin(*PAYMENT_METHODS), F.lit(False)),
         quoted_reason("invalid payment method: '", F.col("_method"))),
        (F.col("order_id").isNotNull() & F.col("_order_raw").isNull(),
         F.concat(F.lit("order_id not numeric:'"), F.col("order_id"), F.lit("'"))),
    ])
    last = first_failure([(F.col("_paid_at").isNull(), _violated("payment_date"))])
    keys = feed.withColumns(typed).select("line_no", *PAYMENT_KEY, _sound(first, last).alias("_sound"))
    decided = _first_of_order(keys, order_map, PAYMENT_KEY[1:], F.col("_sound") & F.col("_order_id").isNotNull(), earlier_payments, PAYMENT_KEY)
    f = join_numbered(feed, decided.select("line_no", "_order_id", "_repeat", "_new"), "line_no", first_id, "payment_id", where=F.col("_new"))
    f = _decide(f.withColumns(typed).withColumns(_if_refused("payment_id", _first=first, _last=last)), [
        (F.col("_repeat"), REJECTED, F.lit(DUPLICATE_PAYMENT)),
        (F.col("_first").isNotNull(), REJECTED, F.col("_first")),
        (F.col("_order_id").isNull(), REJECTED, _orphan("order_id", shown(F.col("order_id")))),
        (F.col("_last").isNotNull(), REJECTED, F.col("_last")),
    ])
    # Repeats are found by the raw method and date of inserted payments.
    return _needed(f, _raw_columns(feed), PAYMENT_KEY,
                   ["_order_raw", "_amount", "_order_id", "_paid_at", "_method"], "payment_id")


def payment_fates(classified: DataFrame) -> DataFrame:
    ok = F.col("outcome") == INSERTED
    return classified.select(
        "line_no", "outcome", "payment_id", F.when(ok, F.col("_order_id")).alias("order_id"),
        F.when(ok, F.col("_amount")).alias("amount"), F.when(ok, F.col("_paid_at")).alias("payment_date"),
        F.when(ok, F.col("_method")).alias("method"), "rejection_reason")


def payment_rows(classified: DataFrame) -> DataFrame:
    rows = payment_fates(classified).where(F.col("outcome") == INSERTED).select(
        F.col("payment_id").alias("id"), "order_id", "amount", "payment_date", "method")
    return specs.conform(rows, specs.PAYMENTS)


# ---------------------------------------------------------------------------------------------
# shared projections


def fates(classified: DataFrame, table: str) -> DataFrame:
    """Per feed line: outcome, stored id, and (for orders, lines, payments) the stored values."""
    if table == "orders":
        return order_fates(classified)
    if table == "order_items":
        return order_item_fates(classified)
    if table == "payments":
        return payment_fates(classified)
    return classified.select("line_no", "outcome", ID_COLUMNS[table], "rejection_reason")


def rejects(classified: DataFrame, table: str, raw_columns: list[str]) -> DataFrame:
    """Rejected rows with their raw text unchanged, the source table and the reason."""
    return (classified.where(F.col("outcome") == REJECTED)
            .select(F.lit(table).alias("source_table"), "line_no", *raw_columns, "rejection_reason"))


def raw_id_key_map(classified: DataFrame, table: str) -> DataFrame:
    """Raw feed id -> stored id, over inserted and reused rows with an integer raw id.

    A new row beats a reused one, then the later line wins.
    """
    id_col = ID_COLUMNS[table]
    mapped = (classified.where(F.col("outcome").isin(INSERTED, EXISTING))
              .select(parse_integer(F.col("id")).alias("raw_id"), F.col(id_col),
                      (F.col("outcome") == INSERTED).alias("_is_new"), "line_no"))
    return key_map(mapped, "raw_id", id_col, ("_is_new", "line_no"))


def outcome_counts(classified: DataFrame, table: str) -> DataFrame:
    """One row: feed rows, inserted, existing and rejected counts of a load."""
    return classified.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("outcome") == INSERTED).alias("inserted"),
        F.count_if(F.col("outcome") == EXISTING).alias("existing"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected"),
    ).select(F.lit(table).alias("source_table"), *[F.col(c).cast("bigint") for c in
                                                   ("total_rows", "inserted", "existing", "rejected")])


def utc_now() -> datetime:
    """The load time used for columns the feed does not fill (whole seconds, UTC)."""
    return datetime.now(timezone.utc).replace(microsecond=0)
