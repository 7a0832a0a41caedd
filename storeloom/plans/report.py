"""The sales report document: four reports as titled CSV sections in one file.

Each section is a ``# <title>`` line, a header of the report's columns, one
CSV line per row in the report's order, and an empty line. NULL is an empty
field, money has two decimals, months read ``YYYY-MM-DD 00:00:00+00:00``.
Lines are rendered by Spark (``to_csv``), tagged with ``(section, position)``
and numbered over the document; the document is small (one line per
category, customer, status and month), so it is written as one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.plans import sales
from storeloom.sources.files import write_file

SECTION_TITLES = ("Revenue by Category", "Top 5 Customers by Spend", "Orders by Status",
                  "Month-over-Month Revenue")

# Position of a section's closing empty line, behind all others.
LAST = 2 ** 31 - 1

CSV_FIELD_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv_line(cols: list[Column]) -> Column:
    return F.to_csv(F.struct(*cols), CSV_FIELD_OPTIONS)


def _field(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType.simpleString()
    if data_type == "date":
        return F.concat(F.date_format(F.col(name), "yyyy-MM-dd"), F.lit(" 00:00:00+00:00")).alias(name)
    return F.col(name).cast("string").alias(name)


def section_lines(section: int, title: str, report: DataFrame, order: list[Column]) -> DataFrame:
    """``(section, position, text)`` lines of one section; rows keep the report's order."""
    spark = report.sparkSession
    head = spark.createDataFrame([(section, 1, f"# {title}"), (section, 2, ",".join(report.columns)), (section, LAST, "")],
                                 "section int, position int, text string")
    body = report.select(F.row_number().over(Window.orderBy(*order)).alias("_pos"),
                         _csv_line([_field(report, c) for c in report.columns]).alias("text"))
    body = body.select(F.lit(section).alias("section"), (F.col("_pos") + 2).cast("int").alias("position"), "text")
    return head.unionByName(body)


def sales_report_lines(customers: DataFrame, products: DataFrame, orders: DataFrame,
                       items: DataFrame) -> DataFrame:
    """Every line of the document: ``(section, line, text)``, ``line`` 1-based over the document."""
    reports = [
        (sales.revenue_by_category(products, orders, items),
         [F.col("total_revenue").desc(), F.col("category").asc()]),
        (sales.top_customers(customers, orders, items), [F.col("total_spend").desc(), F.col("customer_id").asc()]),
        (sales.orders_by_status(orders), [F.col("order_count").desc(), F.col("status").asc()]),
        (sales.monthly_revenue(orders, items), [F.col("month").asc()]),
    ]
    lines = None
    for i, ((report, order), title) in enumerate(zip(reports, SECTION_TITLES), start=1):
        part = section_lines(i, title, report, order)
        lines = part if lines is None else lines.unionByName(part)
    numbered = Window.orderBy("section", "position")
    return lines.select("section", F.row_number().over(numbered).cast("int").alias("line"), "text")


def write_sales_report(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Write the document as one UTF-8 file at ``path``, replacing an earlier one whole."""
    texts = [row.text for row in lines.orderBy("line").toLocalIterator()]
    write_file(spark, path, "".join(f"{text}\n" for text in texts), replace=True)
