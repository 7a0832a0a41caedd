"""The store: five tables at one place on shared storage, changed by whole commits.

A table is a list of Parquet paths whose union is the table. Each commit writes a
new numbered version of these lists as one small file; readers take the latest
version, so they see all of a commit or nothing of it, also while a job writes or
after it died. Data that no version lists was never stored. If two jobs commit on
top of the same version, the second one fails and leaves the store as it is.

Stored files are never changed. To change rows, the files that hold them are
written anew, and all others stay in the next version as they are.

A version also holds the ledger of the latest load: for each feed already
decided, the files with every line's fate. Rows are appended in the same commit
that enters their lines' fates, so a line is stored at most once, however often a
load is started again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.sources.files import file_names, read_file, write_file, write_table


@dataclass(frozen=True)
class Ledger:
    """One load of the feeds: the fates of decided feeds' lines, and whether orders' totals are still to be recomputed.

    ``decided`` lists files for each table; a line in a later file replaces the same line in earlier ones.
    """

    decided: dict[str, list[str]] = field(default_factory=dict)
    totals_due: bool = False

    def enter(self, table: str, path: str, totals_due: bool) -> Ledger:
        decided = self.decided | {table: [*self.decided.get(table, []), path]}
        return replace(self, decided=decided, totals_due=self.totals_due or totals_due)


@dataclass(frozen=True)
class Version:
    """The tables' paths, the latest load, and the paths of order lines that the orders' totals cover."""

    number: int
    tables: dict[str, list[str]]
    ledger: Ledger | None = None
    totalled: list[str] = field(default_factory=list)


def _plain(file: str) -> str:
    """A file's address in one spelling: Spark writes it with one or three slashes, and escaped."""
    return re.sub("^([a-z0-9]+):/+", r"\1:/", unquote(file))


def _file_number() -> Column:
    """Stands for the name of a row's file, which is long and would be most of a row that has few other columns."""
    return F.xxhash64("_metadata.file_path")


class Store:
    """A store at ``place``; whoever knows the place can read and change it."""

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, place: str, tables: dict[str, list[str]]) -> Store:
        """A new store whose tables begin as the given Parquet paths, which stay where they are."""
        store = cls(spark, place)
        store._write(Version(1, tables))
        return store

    def _write(self, version: Version) -> Version:
        write_file(self.spark, f"{self.place}/versions/{version.number:012d}.json", json.dumps(asdict(version)))
        return version

    def latest(self) -> Version:
        names = file_names(self.spark, f"{self.place}/versions")
        if not names:
            raise FileNotFoundError(f"no store at {self.place}")
        found = json.loads(read_file(self.spark, f"{self.place}/versions/{max(names)}"))
        return Version(found["number"], found["tables"], Ledger(**found["ledger"]) if found["ledger"] else None,
                       found["totalled"])

    def commit(self, based_on: Version, tables: dict[str, list[str]], ledger: Ledger | None = None,
               totalled: list[str] | None = None) -> Version:
        """Make the version after ``based_on``, with the given tables changed."""
        return self._write(Version(based_on.number + 1, based_on.tables | tables, ledger or based_on.ledger,
                                   based_on.totalled if totalled is None else totalled))

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        return self.spark.read.parquet(*(version or self.latest()).tables[table])

    def located(self, table: str, version: Version | None = None) -> DataFrame:
        """The table's rows with ``_file``, a number that stands for the file which holds the row."""
        return self.read(table, version).withColumn("_file", _file_number())

    def new_folder(self, name: str) -> str:
        """An unused folder for a job's data inside the store."""
        return f"{self.place}/{name}-{uuid4().hex[:12]}"

    def merged(self, table: str, version: Version, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
               folder: str) -> list[str]:
        """The table's paths after ``merge(rows, changes)`` was applied to the files that hold a changed row.

        ``changes`` has the ``id`` and ``_file`` of each such row. The new files go to ``folder``. Only their names,
        never rows, pass through the driver.
        """
        stored = self.read(table, version)
        named = stored.select(F.col("_metadata.file_path").alias("file"), _file_number().alias("_file")).distinct()
        changed = {_plain(row.file) for row in named.join(changes.select("_file").distinct(), "_file", "left_semi").collect()}
        files = [unquote(file) for file in stored.inputFiles()]
        to_merge = [file for file in files if _plain(file) in changed]
        if not to_merge:
            return version.tables[table]
        write_table(merge(self.spark.read.schema(stored.schema).parquet(*to_merge), changes.drop("_file")), folder)
        return [*(file for file in files if file not in to_merge), folder]
