"""Feeds delivered as CSV files, read by any number of tasks. All field values are made up."""

from __future__ import annotations

import csv
import io
import random

import pytest

from storeloom import jobs
from storeloom.plans import etl
from storeloom.session import new_run_dir
from storeloom.sources.csv_io import read_csv_feed
from storeloom.sources.tables import LOAD_ORDER, read_feed
from tests.compare import spark_rows

FIELDS = ["plain", " padded\t", 'a "quoted", word', "two\nlines", '"\n"\n', "\n\n\n", "", "NA", "null", "\\", 'back\\"slash', "é ü\u0085",
          "cr\rlf\r\n", ",", '""', "'", "#", "long " * 60]


@pytest.fixture
def small_splits(spark):
    """Tasks that read 64 bytes each."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(folder, rows, files, line_end="\n", quoting=csv.QUOTE_MINIMAL):
    folder.mkdir()
    for number in range(files):
        text = io.StringIO()
        out = csv.writer(text, lineterminator=line_end, quoting=quoting)
        out.writerow(["id", 'a "name"\nof two lines', "text"])
        out.writerows(rows[number * len(rows) // files:(number + 1) * len(rows) // files])
        (folder / f"part-{number}.csv").write_bytes(text.getvalue().encode())


@pytest.mark.parametrize("files, line_end, quoting", [(1, "\n", csv.QUOTE_MINIMAL), (12, "\r\n", csv.QUOTE_MINIMAL), (3, "\n", csv.QUOTE_ALL)])
def test_records_come_back_unchanged_and_in_order(spark, tmp_path, small_splits, files, line_end, quoting):
    pick = random.Random(files)
    rows = [(str(i), pick.choice(FIELDS), pick.choice(FIELDS)) for i in range(150)]
    write(tmp_path / "feed", rows, files, line_end, quoting)
    read = read_csv_feed(spark, str(tmp_path / "feed"), ["id", "name", "text"], new_run_dir(spark, "test-csv"))
    found = [tuple(row) for row in read.orderBy("line_no").collect()]
    assert found == [(i + 1, key, name or None, text or None) for i, (key, name, text) in enumerate(rows)]


def test_whole_lines_stay_where_they_are_read(spark, tmp_path):
    write(tmp_path / "feed", [("1", "a", "b")], 1)
    read = read_csv_feed(spark, str(tmp_path / "feed"), ["id", "name", "text"], new_run_dir(spark, "test-csv"))
    assert "hashpartitioning(split" not in read._jdf.queryExecution().executedPlan().toString()


def test_files_without_records(spark, tmp_path):
    write(tmp_path / "feed", [], 2)
    (tmp_path / "feed" / "part-1.csv").write_text('id,name,text\n\n7,"a\n\nb",\n\n', encoding="utf-8")
    read = read_csv_feed(spark, str(tmp_path / "feed"), ["id", "name", "text"], new_run_dir(spark, "test-csv"))
    assert [tuple(row) for row in read.collect()] == [(1, "7", "a\n\nb", None)]


def test_loading_csv_feeds_equals_loading_the_feeds(spark, small_dir, tmp_path):
    places = {}
    for table in LOAD_ORDER:
        rows = [row[1:] for row in read_feed(spark, small_dir, table).orderBy("line_no").collect()]
        (tmp_path / table).mkdir()
        with open(tmp_path / table / "feed.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([read_feed(spark, small_dir, table).columns[1:], *rows])
        places[table] = str(tmp_path / table)
    store = jobs.new_store(spark, small_dir, "test-csv-load")
    found = jobs.load_csv_feeds(places, store)
    assert found.columns == ["source_table", "position", "outcome", "stored_id", "rejection_reason"]
    run = etl.run_etl({table: read_feed(spark, small_dir, table) for table in LOAD_ORDER}, jobs.new_store(spark, small_dir, "test-load"))
    positions = {}
    for table in LOAD_ORDER:
        lines = sorted(row.line_no for row in read_feed(spark, small_dir, table).collect())
        positions |= {(table, line): place for place, line in enumerate(lines, 1)}
    expected = [(row[0], positions[row[0], row[1]], *row[2:]) for row in spark_rows(etl.feed_fates(run.classified))]
    assert sorted(spark_rows(found), key=str) == sorted(expected, key=str)
