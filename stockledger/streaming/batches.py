"""Micro-batch plumbing shared by the stream jobs.

The stateful stream jobs run the library's exact batch operators inside
``foreachBatch``. Each micro-batch reads the state committed by the batch
before it, writes its outputs to folders named after its batch id (overwriting
on a retry, so a batch that ran but was not recorded in the stream checkpoint
runs again with the same result) and then writes a small commit marker naming
its state. Replays are dropped by an anti-join against the keys already
written. Each commit also carries the highest request_seq seen so far: rows
above it are new without a lookup, so only replays are checked, within their
own key range, where Parquet statistics skip most files.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sources.tables import newest_entry

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("state", T.StringType())]
)


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table read as a stream with its declared schema.

    A table stored as a folder is streamed as that folder (new files become new
    micro-batches). A table stored as one file is streamed from its parent
    folder, keeping only files with that name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    clean = path.rstrip("/")
    files = spark.read.schema(schema).parquet(clean).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("://")[-1]):
        parent, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(clean)


def drain(stream_writer, checkpoint: str) -> None:
    """Run a stream until every input present now is processed, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])


def earlier_keys(
    spark: SparkSession, root: str, schema: T.StructType, batch_id: int, lo, hi
) -> DataFrame:
    """request_seq values written by batches before ``batch_id`` within [lo, hi]."""
    table = read_or_empty(spark, root, with_batch(schema))
    return (
        table.where((F.col("batch") < batch_id) & F.col("request_seq").between(lo, hi))
        .select("request_seq")
        .distinct()
    )


def unseen(
    rows: DataFrame,
    written_root: str,
    schema: T.StructType,
    batch_id: int,
    high_water: int | None,
) -> DataFrame:
    """Rows (each request_seq once) that no earlier batch wrote under ``written_root``.

    ``high_water`` is the highest request_seq any earlier batch held (None before
    the first). Rows above it are new without a lookup; only the rest, the
    replays, are checked against the written keys within their own range, so a
    batch of fresh requests never scans what earlier batches wrote.
    """
    if high_water is None:
        return rows
    fresh = rows.where(F.col("request_seq") > high_water)
    older = rows.where(F.col("request_seq") <= high_water)
    lo, hi = older.agg(F.min("request_seq"), F.max("request_seq")).first()
    if lo is None:
        return fresh
    seen = earlier_keys(rows.sparkSession, written_root, schema, batch_id, lo, hi)
    return fresh.unionByName(older.join(seen, "request_seq", "left_anti"))


def next_high_water(previous: int | None, batch_hi: int) -> int:
    return batch_hi if previous is None else max(previous, batch_hi)


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    path = f"{root}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def last_commit_before(spark: SparkSession, root: str, batch_id: int) -> dict | None:
    """The state committed by the latest batch before ``batch_id``, if any."""
    newest = newest_entry(spark, f"{root}/commits", below=f"c{batch_id:012d}")
    return json.loads(spark.read.schema(_COMMIT_SCHEMA).json(newest).first().state) if newest else None


def commit(spark: SparkSession, root: str, batch_id: int, state: dict) -> None:
    spark.createDataFrame([(batch_id, json.dumps(state))], _COMMIT_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).json(f"{root}/commits/c{batch_id:012d}")


def latest_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows written per batch, read back without the batch column."""
    return read_or_empty(spark, root, with_batch(schema)).drop("batch")
