"""Declarative specs of the five stored tables.

Spark's Parquet tables do not enforce primary keys, NOT NULL, CHECK or
foreign keys, so each table carries its constraints here as data; the load
rules, the constraint audit and the delete checks read them from this module.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.functions.status import ORDER_STATUSES, PAYMENT_METHODS


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    on_delete: str  # "restrict" or "cascade"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ("id",)
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    def not_null(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    def checks(self) -> dict[str, Column]:
        """Column -> CHECK condition; a NULL value passes a CHECK."""
        return check_conditions(self.name)


def _f(name: str, data_type: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, data_type, nullable)


MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)

CUSTOMERS = TableSpec(
    "customers",
    T.StructType([
        _f("id", T.LongType(), False), _f("name", T.StringType(), False), _f("email", T.StringType(), False),
        _f("phone", T.StringType()), _f("address", T.StringType()), _f("created_at", T.TimestampType(), False),
    ]),
    unique=(("email",),),
    max_length={"name": 100, "phone": 20},
    defaults={"created_at": "now"},
)

PRODUCTS = TableSpec(
    "products",
    T.StructType([
        _f("id", T.LongType(), False), _f("title", T.StringType(), False), _f("description", T.StringType()),
        _f("category", T.StringType(), False), _f("brand", T.StringType()), _f("price", MONEY, False),
        _f("discount_percentage", PERCENT, False), _f("stock_quantity", T.IntegerType(), False),
        _f("rating", T.DecimalType(3, 2)), _f("availability_status", T.StringType()),
        _f("minimum_order_quantity", T.IntegerType()), _f("created_at", T.TimestampType(), False),
        _f("updated_at", T.TimestampType(), False),
    ]),
    max_length={"title": 200, "category": 100, "brand": 100, "availability_status": 30},
    defaults={"discount_percentage": 0, "stock_quantity": 0, "availability_status": "In Stock",
              "minimum_order_quantity": 1, "created_at": "now", "updated_at": "now"},
)

ORDERS = TableSpec(
    "orders",
    T.StructType([
        _f("id", T.LongType(), False), _f("customer_id", T.LongType(), False),
        _f("order_date", T.TimestampType(), False), _f("status", T.StringType(), False),
        _f("total_amount", MONEY, False),
    ]),
    foreign_keys=(ForeignKey("customer_id", "customers", "restrict"),),
    max_length={"status": 30},
    defaults={"order_date": "now", "status": "pending"},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    T.StructType([
        _f("id", T.LongType(), False), _f("order_id", T.LongType(), False), _f("product_id", T.LongType(), False),
        _f("quantity", T.IntegerType(), False), _f("unit_price", MONEY, False),
        _f("discount_percentage", PERCENT, False),
    ]),
    unique=(("order_id", "product_id"),),
    foreign_keys=(ForeignKey("order_id", "orders", "cascade"), ForeignKey("product_id", "products", "restrict")),
    defaults={"quantity": 1, "discount_percentage": 0},
)

PAYMENTS = TableSpec(
    "payments",
    T.StructType([
        _f("id", T.LongType(), False), _f("order_id", T.LongType(), False), _f("amount", MONEY, False),
        _f("payment_date", T.TimestampType(), False), _f("method", T.StringType(), False),
    ]),
    foreign_keys=(ForeignKey("order_id", "orders", "restrict"),),
    max_length={"method": 30},
    defaults={"payment_date": "now"},
)

SPECS = {s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)}


def check_conditions(table: str) -> dict[str, Column]:
    """The CHECK constraints of a table, column -> condition that must hold."""
    return {column: F.expr(condition) for column, condition in CHECKS.get(table, {}).items()}


def _one_of(column: str, values: tuple[str, ...]) -> str:
    return f"{column} IN ({', '.join(repr(value) for value in values)})"


# Conditions as SQL text, by table and column.
CHECKS = {
    "products": {
        "price": "price >= 0",
        "discount_percentage": "discount_percentage BETWEEN 0 AND 100",
        "stock_quantity": "stock_quantity >= 0",
        "rating": "rating BETWEEN 0 AND 5",
        "minimum_order_quantity": "minimum_order_quantity > 0",
    },
    "orders": {
        "status": _one_of("status", ORDER_STATUSES),
        "total_amount": "total_amount >= 0",
    },
    "order_items": {
        "quantity": "quantity > 0",
        "unit_price": "unit_price >= 0",
        "discount_percentage": "discount_percentage BETWEEN 0 AND 100",
    },
    "payments": {
        "amount": "amount > 0",
        "method": _one_of("method", PAYMENT_METHODS),
    },
}


def apply_defaults(df, spec: TableSpec, now):
    """Fill the spec's columns that ``df`` omits with their defaults (``now`` for the time defaults).

    Only omitted columns are filled: a column that is present keeps its values,
    an explicit NULL included. Omitted columns without a default are NULL.
    """
    for fld in spec.schema.fields:
        if fld.name in df.columns:
            continue
        default = spec.defaults.get(fld.name)
        value = F.lit(now) if default == "now" else F.lit(default)
        df = df.withColumn(fld.name, value.cast(fld.dataType))
    return df


def conform(df, spec: TableSpec):
    """Select the spec's columns, in order, cast to the spec's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
