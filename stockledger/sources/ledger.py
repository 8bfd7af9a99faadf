"""The shop's current tables: those of a folder, with what jobs have changed since.

A ledger is a folder of versions. A job reads the tables of the latest version, writes whole
new tables or added rows beside them, and ends with one small entry that names the files of
every table from then on. Appending orders never rewrites the orders before them, and an
earlier version stays readable.

The entry takes effect at once or not at all. A version can be written only once: if another
job has committed since the tables were read, the commit is refused, its files are removed,
and the job has to run again on the tables as they now stand.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.schemas import SCHEMAS
from stockledger.sources.tables import Tables, table_path, write_table


#: Tables that only jobs fill.
FILLED = (
    "closings", "invoices", "merged_customers", "product_snapshot", "sales_totals",
    "archived_sales_orders", "archived_order_details", "archived_shipments",
)


class StaleTables(Exception):
    """Another job has changed the tables since this one read them."""


def stored_schema(name: str) -> T.StructType:
    """The declared schema with 64-bit units, as stock may outgrow 32 bits over many runs.
    An archive has the columns of its table."""
    name = name.removeprefix("archived_")
    return T.StructType(
        [
            T.StructField(f.name, T.LongType() if f.name in ("units", "quantity") else f.dataType, True)
            for f in SCHEMAS[name].fields
        ]
    )


class Ledger(Tables):
    """Tables of ``data_dir`` as the latest version under ``root`` leaves them, or as
    ``version`` left them.

    ``state`` is what jobs have kept with the tables, such as the last ids issued.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str, version: int | None = None):
        super().__init__(spark, data_dir)
        self.root = root.rstrip("/")
        self.version, self._files, self.state = self._read(version)

    def _entry(self, version: int):
        """The file of a version's entry, and the file system that holds it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/entries/v{version:09d}.json")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read(self, version: int | None) -> tuple[int, dict[str, list[str]], dict]:
        if version is None:
            first, files = self._entry(1)
            folder = first.getParent()
            names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
            version = max((int(name[1:10]) for name in names if name.startswith("v")), default=0)
        if version == 0:
            return 0, {}, {}
        entry = json.loads(self.spark.read.text(self._entry(version)[0].toString(), wholetext=True).first()[0])
        return entry["version"], entry["files"], entry["state"]

    def files(self, name: str) -> list[str]:
        """Where a table's rows are; a table that only jobs fill starts without any."""
        return self._files.get(name, [] if name in FILLED else [table_path(self.data_dir, name)])

    def __getattr__(self, name: str) -> DataFrame:
        return self[name] if name in FILLED else super().__getattr__(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.rows_of(name, self.files(name))
        return self._cache[name]

    def rows_of(self, name: str, files: list[str]) -> DataFrame:
        """The rows in some files of a table."""
        schema = stored_schema(name)
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def new_folder(self) -> str:
        """A folder of its own for the tables that one commit writes."""
        return f"{self.root}/tables/{uuid.uuid4().hex}"

    def commit(
        self,
        replaced: dict[str, DataFrame] | None = None,
        appended: dict[str, DataFrame] | None = None,
        state: dict | None = None,
    ) -> None:
        """Write the next version: whole new tables, rows added to tables, and ``state``.
        Raises :class:`StaleTables` and leaves nothing behind if another job was faster."""
        self._check_current(self.version + 1)
        folder = self.new_folder()
        files: dict[str, list[str]] = {}
        for changes, keep in ((replaced or {}, False), (appended or {}, True)):
            for name, df in changes.items():
                typed = df.select(*[F.col(f.name).cast(f.dataType) for f in stored_schema(name).fields])
                write_table(typed, f"{folder}/{name}")
                files[name] = [*(self.files(name) if keep else []), f"{folder}/{name}"]
        try:
            self.enter(files, state)
        except StaleTables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            self._entry(1)[1].delete(path, True)
            raise

    def _check_current(self, version: int) -> None:
        path, store = self._entry(version)
        if store.exists(path):
            raise StaleTables(f"version {version} of {self.root} was written by another job")

    def enter(self, files: dict[str, list[str]], state: dict | None = None) -> None:
        """Make written ``files`` of some tables the next version."""
        version = self.version + 1
        files, state = {**self._files, **files}, {**self.state, **(state or {})}
        self._check_current(version)
        path, store = self._entry(version)
        try:
            out = store.create(path, False)  # fails if the file exists
        except Exception as err:
            if "AlreadyExists" in str(err):
                raise StaleTables(f"version {version} of {self.root} was written by another job") from err
            raise
        out.write(json.dumps({"version": version, "files": files, "state": state}).encode())
        out.close()
        self.version, self._files, self.state = version, files, state
        self._cache.clear()
