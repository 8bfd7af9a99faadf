"""Reading the shop's tables with their declared schemas, and writing results.

Tables are Parquet folders or files named after the table (``<dir>/<name>.parquet``).
Result tables are written under the output root: the session setting
``stockledger.output.dir`` when present, otherwise a ``stockledger`` folder in
the cluster's shared checkpoint directory (``spark.checkpoint.dir``). Each write
goes to a fresh sub-folder, so concurrent or repeated runs never overwrite each
other and a re-run after a lost executor starts clean.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.schemas import SCHEMAS

OUTPUT_DIR_KEY = "stockledger.output.dir"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (projection and filters push down)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazy access to the tables in one folder; each table is read once per object."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; raises when none is set."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir to a shared folder"
    )


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/stockledger"


def new_output_path(spark: SparkSession, name: str, run: str | None = None) -> str:
    """A fresh folder for one written table, or the folder of the named run, where a job
    that stopped finds what it had finished."""
    return f"{output_root(spark)}/{name}/{run or uuid.uuid4().hex}"


def newest_entry(spark: SparkSession, folder: str, below: str | None = None) -> str | None:
    """The last file of the last folder under ``folder``, by name, or None. With ``below``,
    only folders named before it count. Files are listed, not read."""
    try:
        names = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    parent = F.element_at(F.split("path", "/"), -2)
    return names.where(parent < below if below else F.lit(True)).agg(F.max("path")).first()[0]


def write_table(
    df: DataFrame,
    path: str,
    sort_by: list[str] | None = None,
    partitions: int | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    With ``sort_by``, rows are range-partitioned and sorted by those keys so
    readers can skip row groups by min/max statistics. ``replace`` overwrites
    what a failed attempt of the same step left at ``path``; otherwise an
    existing path is an error.
    """
    out = df
    if sort_by:
        keys = [F.col(k).asc_nulls_first() for k in sort_by]
        out = (
            out.repartitionByRange(partitions, *keys) if partitions else out.repartitionByRange(*keys)
        ).sortWithinPartitions(*keys)
    out.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a fresh folder under the shared checkpoint
    folder and return it read back, with no lineage.

    One job writes the rows (a reliable ``checkpoint()`` would run the plan a
    second time unless it were cached), the files live on shared storage, so the
    result survives the loss of an executor, and later filters on the rows can
    use Parquet statistics.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stockledger-stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- table maintenance
#
# Parquet tables are immutable, so each change returns a new DataFrame that a job
# writes as the next version of the table.


def insert_rows(table: DataFrame, rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Append ``rows`` to ``table``, cast to the table's types. With ``columns``,
    ``rows`` supplies those columns by position and the others are null; without,
    ``rows`` matches the table's columns by position."""
    names = columns or table.columns
    if len(rows.columns) != len(names):
        raise ValueError(f"{len(rows.columns)} values for {len(names)} columns")
    given = dict(zip(names, rows.columns))
    typed = rows.select(
        *[
            (F.col(given[f.name]) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema.fields
        ]
    )
    return table.unionByName(typed)


def update_where(table: DataFrame, predicate, assignments: dict) -> DataFrame:
    """Set columns to Column expressions on rows where ``predicate`` is true; a
    null predicate leaves the row as it is."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.withColumns(
        {name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def delete_where(table: DataFrame, predicate) -> DataFrame:
    """Remove rows where ``predicate`` is true; a null predicate keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def default_timestamp(rows: DataFrame, column: str, as_of) -> DataFrame:
    """Stamp ``column`` with ``as_of`` when the rows do not supply it; a column that
    is present keeps its values, explicit nulls included."""
    if column in rows.columns:
        return rows
    return rows.withColumn(column, F.lit(as_of).cast("timestamp_ntz"))
