"""Integrity checks: the schema's constraints as data-quality jobs.

Parquet tables carry no primary-key, foreign-key, NOT NULL, length or check
constraints, so each rule becomes a job that returns the offending rows. Keys are
aggregated before any join (map-side partial counts), so a key held by a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.schemas import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    MANDATORY,
    PHONE_PREFIXES,
    PRIMARY_KEYS,
    SCHEMAS,
)

TableSource = Callable[[str], DataFrame]


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else empty


def _first_column(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]


def distinct_requests(df: DataFrame) -> DataFrame:
    """A request log with replays removed (rows sharing request_seq are copies)."""
    return df.dropDuplicates(["request_seq"])


# ---------------------------------------------------------------- primary keys


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and the null key if any row has it."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
    )


def check_primary_key(tables: TableSource) -> DataFrame:
    frames = [
        duplicate_keys(tables(t), k).select(
            F.lit(t).alias("table_name"), F.col(k).cast("long").alias("key_value"), "row_count"
        )
        for t, k in PRIMARY_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- foreign keys


def orphan_values(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-null reference values with no parent row, with the number of child rows."""
    counts = (
        child.where(F.col(fk).isNotNull())
        .groupBy(fk)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return counts.join(keys, fk, "left_anti")


def check_foreign_key(tables: TableSource) -> DataFrame:
    frames = [
        orphan_values(tables(child), col, tables(parent), col).select(
            F.lit(child).alias("child_table"),
            F.lit(col).alias("fk_column"),
            F.col(col).cast("long").alias("fk_value"),
            "row_count",
        )
        for child, col, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- not null, length, phone


def check_not_null(tables: TableSource) -> DataFrame:
    frames = []
    for table, columns in MANDATORY.items():
        df = tables(table)
        rid = F.col(_first_column(table)).cast("long").alias("row_id")
        for c in columns:
            frames.append(
                df.where(F.col(c).isNull()).select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), rid
                )
            )
    return reduce(DataFrame.unionByName, frames)


def measured_length(c: Column) -> Column:
    """Characters after removing trailing spaces (leading spaces count)."""
    return F.length(F.rtrim(c))


def check_length(tables: TableSource) -> DataFrame:
    frames = []
    for table, column, limit in LENGTH_LIMITS:
        df = tables(table)
        if table == "purchase_requests":
            df = distinct_requests(df.select("request_seq", column))
        rid = F.col(_first_column(table)).cast("long").alias("row_id")
        length = measured_length(F.col(column))
        frames.append(
            df.where(length > limit).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                rid,
                length.cast("int").alias("length"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def phone_ok(phone: Column, prefixes: tuple[str, ...] = PHONE_PREFIXES) -> Column:
    """A phone passes when null or starting exactly with one of the prefixes."""
    starts = reduce(lambda a, b: a | b, [phone.startswith(p) for p in prefixes])
    return phone.isNull() | starts


def check_phone_prefix(customers: DataFrame, prefixes: tuple[str, ...] = PHONE_PREFIXES) -> DataFrame:
    return customers.where(~phone_ok(F.col("cell_phone"), prefixes)).select(
        "customer_id", "cell_phone"
    )


# ---------------------------------------------------------------- combined summary


def violation_sets(tables: TableSource) -> dict[str, DataFrame]:
    """Each check's offending rows, keyed by check name (the side tables)."""
    return {
        "primary_key": check_primary_key(tables),
        "foreign_key": check_foreign_key(tables),
        "not_null": check_not_null(tables),
        "length": check_length(tables),
        "phone_prefix": check_phone_prefix(tables("customers")),
    }


def integrity_summary(violations: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per check, table and column (only where there is one)."""
    pk = violations["primary_key"].alias("v")
    pk_key = F.create_map(*[x for t, k in PRIMARY_KEYS.items() for x in (F.lit(t), F.lit(k))])
    parts = [
        pk.groupBy("table_name")
        .agg(F.sum("row_count").alias("violations"))
        .select(
            F.lit("primary_key").alias("check_name"),
            "table_name",
            pk_key[F.col("table_name")].alias("column_name"),
            "violations",
        ),
        violations["foreign_key"]
        .groupBy("child_table", "fk_column")
        .agg(F.sum("row_count").alias("violations"))
        .select(
            F.lit("foreign_key").alias("check_name"),
            F.col("child_table").alias("table_name"),
            F.col("fk_column").alias("column_name"),
            "violations",
        ),
        violations["not_null"]
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("not_null").alias("check_name"), "table_name", "column_name", "violations"),
        violations["length"]
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("length").alias("check_name"), "table_name", "column_name", "violations"),
        violations["phone_prefix"]
        .agg(F.count(F.lit(1)).alias("violations"))
        .where(F.col("violations") > 0)
        .select(
            F.lit("phone_prefix").alias("check_name"),
            F.lit("customers").alias("table_name"),
            F.lit("cell_phone").alias("column_name"),
            "violations",
        ),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "check_name", "table_name", "column_name", F.col("violations").cast("long")
    )


# ---------------------------------------------------------------- master data load

_MASTER_RULES: dict[str, dict] = {
    "suppliers": {"key": "supplier_id"},
    "categories": {"key": "category_id"},
    "brands": {"key": "brand_id"},
    "item_kinds": {"key": "item_id"},
    "customers": {"key": "customer_id"},
}


def master_rejections(table: str, df: DataFrame) -> DataFrame:
    """``df`` with a ``reasons`` array naming every declared rule the row breaks."""
    key = _MASTER_RULES[table]["key"]
    dup = duplicate_keys(df, key).where(F.col(key).isNotNull()).select(
        key, F.lit(True).alias("_dup")
    )
    flagged = df.join(dup, key, "left")
    checks: list[Column] = [
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col("_dup"), F.lit("duplicate_key")),
    ]
    for c in MANDATORY.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"null_{c}")))
    for t, c, limit in LENGTH_LIMITS:
        if t == table:
            checks.append(F.when(measured_length(F.col(c)) > limit, F.lit(f"too_long_{c}")))
    if table == "customers":
        checks.append(F.when(~phone_ok(F.col("cell_phone")), F.lit("bad_phone_prefix")))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_dup")


def split_master(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows with their reasons)."""
    flagged = master_rejections(table, df)
    accepted = flagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = flagged.where(F.size("reasons") > 0)
    return accepted, rejected


def load_summary(counts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table: rows read, accepted and rejected, from the flagged rows."""
    parts = [
        flagged.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.size("reasons") == 0, 1)).alias("rows_accepted"),
            F.count(F.when(F.size("reasons") > 0, 1)).alias("rows_rejected"),
        ).select(F.lit(t).alias("table_name"), "rows_read", "rows_accepted", "rows_rejected")
        for t, flagged in counts
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- plain SQL

CHECK_PHONE_PREFIX_SQL = """
SELECT customer_id, cell_phone FROM customers
WHERE cell_phone IS NOT NULL
  AND NOT (starts_with(cell_phone, '016') OR starts_with(cell_phone, '017')
           OR starts_with(cell_phone, '018'))
"""


def _pk_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, COUNT(*) AS row_count "
        f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
        for t, k in PRIMARY_KEYS.items()
    ]
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = [
        f"SELECT '{c}' AS child_table, '{col}' AS fk_column, CAST(x.{col} AS BIGINT) AS fk_value, "
        f"COUNT(*) AS row_count FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {p} y WHERE y.{col} = x.{col}) GROUP BY x.{col}"
        for c, col, p in FOREIGN_KEYS
    ]
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_first_column(t)} AS BIGINT) AS row_id "
        f"FROM {t} WHERE {c} IS NULL"
        for t, cols in MANDATORY.items()
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _length_sql() -> str:
    parts = []
    for t, c, n in LENGTH_LIMITS:
        rid = _first_column(t)
        src = f"(SELECT DISTINCT {rid}, {c} FROM {t})" if t == "purchase_requests" else t
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({rid} AS BIGINT) AS row_id, "
            f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {src} x "
            f"WHERE length(rtrim({c}, ' ')) > {n}"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEY_SQL = _pk_sql()
CHECK_FOREIGN_KEY_SQL = _fk_sql()
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_LENGTH_SQL = _length_sql()


def _summary_sql() -> str:
    pk_cols = " ".join(f"WHEN '{t}' THEN '{k}'" for t, k in PRIMARY_KEYS.items())
    return f"""
SELECT 'primary_key' AS check_name, table_name, CASE table_name {pk_cols} END AS column_name,
       CAST(SUM(row_count) AS BIGINT) AS violations FROM ({CHECK_PRIMARY_KEY_SQL}) GROUP BY table_name
UNION ALL
SELECT 'foreign_key', child_table, fk_column, CAST(SUM(row_count) AS BIGINT)
FROM ({CHECK_FOREIGN_KEY_SQL}) GROUP BY child_table, fk_column
UNION ALL
SELECT 'not_null', table_name, column_name, COUNT(*) FROM ({CHECK_NOT_NULL_SQL})
GROUP BY table_name, column_name
UNION ALL
SELECT 'length', table_name, column_name, COUNT(*) FROM ({CHECK_LENGTH_SQL})
GROUP BY table_name, column_name
UNION ALL
SELECT 'phone_prefix', 'customers', 'cell_phone', COUNT(*) FROM ({CHECK_PHONE_PREFIX_SQL})
HAVING COUNT(*) > 0
"""


INTEGRITY_SUMMARY_SQL = _summary_sql()


def _load_sql() -> str:
    parts = []
    for t, rule in _MASTER_RULES.items():
        k = rule["key"]
        conds = [f"{k} IS NULL", f"{k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING COUNT(*) > 1)"]
        conds += [f"{c} IS NULL" for c in MANDATORY.get(t, [])]
        conds += [
            f"coalesce(length(rtrim({c}, ' ')) > {n}, false)"
            for tt, c, n in LENGTH_LIMITS
            if tt == t
        ]
        if t == "customers":
            conds.append(
                "(cell_phone IS NOT NULL AND NOT (starts_with(cell_phone, '016') OR "
                "starts_with(cell_phone, '017') OR starts_with(cell_phone, '018')))"
            )
        bad = " OR ".join(f"coalesce({c}, false)" for c in conds)
        parts.append(
            f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, "
            f"COUNT(*) FILTER (WHERE NOT ({bad})) AS rows_accepted, "
            f"COUNT(*) FILTER (WHERE {bad}) AS rows_rejected FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_MASTER_DATA_SQL = _load_sql()
