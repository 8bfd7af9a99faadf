"""Shared pieces of the text operators: batched passes over a text column, words
and their hashes, and bounded labelled samples.

Texts reach Python as Arrow batches. Each batch is cut into slices of a few
megabytes, so the arrays a slice needs stay small however long its documents are.
One document is never cut.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20

#: The white space that separates words.
SPACES = bytes([0x20, *range(0x09, 0x0E)])

WORD = "[^\\x20\\x09-\\x0D]+"


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts, or lists, hold at most ``limit`` bytes or items, or one
    longer row."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        ends = np.append(0, np.cumsum(values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    else:
        ends = utf8(values)[1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def sent(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """``value`` broadcast to all tasks: call the result there to get it. Classes go with
    it, so workers need not have the package."""
    packed, kept = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get() -> Any:
        if not kept:
            kept.append(pickle.loads(packed.value))
        return kept[0]

    return get


def annotate(
    df: DataFrame,
    column: str,
    new: dict[str, T.DataType],
    work: Callable[..., list],
    keep: list[str] | None = None,
    also: tuple[str, ...] = (),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``keep`` (all columns if None) plus the columns ``new``, which ``work`` makes
    from the texts of one slice and the columns ``also``. A new column replaces one of
    the same name. ``limit`` is the size of a slice."""
    taken = {name.lower() for name in new}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*keep, *(c for c in (column, *also) if c not in keep))
    fields = [T.StructField(name, kind) for name, kind in new.items()]
    schema = T.StructType([*(source.schema[c] for c in keep), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(*map(part.column, (column, *also)))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *made], [*keep, *new])

    return source.mapInArrow(run, schema)


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each text."""
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    letter = inside[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = ends[:-1][np.diff(ends) > 0]
    first[begins] = letter[begins]
    last = letter.copy()
    last[:-1] &= ~letter[1:] | first[1:]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, np.searchsorted(starts, ends)


#: Bytes whose eight-byte codes are held at a time.
STRETCH_BYTES = 1 << 18


def _odd_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from running sums of its bytes' codes. Words are taken in
    stretches, or one longer word, as the sums need many times the memory of the bytes."""
    hashes, at = np.empty(len(starts), np.uint64), 0
    longest = min(len(data), max(STRETCH_BYTES, int((stops - starts).max(initial=0))))
    up, down = _odd_powers(longest + 1)
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(stops, begin + STRETCH_BYTES, side="right")))
        first, last = starts[at:to] - begin, stops[at:to] - begin
        sums = np.zeros(last[-1] + 1, np.uint64)
        np.cumsum(_CODES[data[begin : stops[to - 1]]] * up[: last[-1]], out=sums[1:])
        hashes[at:to] = mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        at = to
    return hashes


def crc_mod(column: str, n: int) -> Column:
    """crc32 of a column's text, modulo ``n``; a null counts as empty."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n


def sampled(rows: DataFrame, group: str, limit: int, key: str = "doc_id") -> DataFrame:
    """At most ``limit`` rows for each value of ``group``, the same in every run: those
    whose ``key`` has the smallest hashes. Each group is first thinned to little more than
    ``limit`` rows by its size, so that no task orders a whole group. Groups are classes
    to learn, so there are few."""
    place = F.xxhash64(key)
    share = F.least(F.lit(1.0), F.lit(limit + 6 * limit**0.5) / F.count("*"))
    shares = rows.groupBy(group).agg(share.alias("_share"))
    uniform = F.pmod(place, F.lit(1 << 30)) / float(1 << 30)
    few = rows.join(F.broadcast(shares), group).where(uniform <= F.col("_share")).drop("_share")
    order = Window.partitionBy(group).orderBy(uniform, F.col(key))
    return few.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= limit).drop("_place")
