"""Finding the same person registered more than once.

``duplicate_customers`` groups records whose normalised name, phone and address
agree exactly: one aggregate and one join back, so a very large group never has
to be gathered into one row or one task's memory.

``resolve_customers`` clusters records linked through a shared phone or a shared
name and address, following links through other records (connected
components). It runs min-label propagation on the bipartite graph of records
and link keys: each round every key takes the smallest label of its records,
every record the smallest label of its keys, and then the label its current
label holds (pointer jumping, so long chains settle in a logarithmic number of
rounds). The steps are aggregates with map-side combining and many-to-one key
joins, so a key shared by millions of records costs one partial aggregate per
task, not one giant group (adaptive execution splits a skewed join partition).
Each round's labels are written to the shared checkpoint folder, which keeps the
plan short and makes a lost executor recompute one round at most. Rounds stop
when no label changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.sources.tables import cut_lineage


def fold_case(c: Column) -> Column:
    """Case folding with built-in functions: upper then lower maps 'ß' to 'ss' and
    'Σ'/'ς' to 'σ' as Unicode case folding does (a few rare letters, such as
    Cherokee, fold differently)."""
    # Upper case would turn the dotless i into an i; it is set aside, as a letter of its own.
    return F.lower(F.translate(F.upper(F.translate(c, "\u0131", "\ue000")), "\ue000", "\u0131"))


def normal_text(c: Column) -> Column:
    """Trimmed, inner runs of spaces collapsed to one, case-folded; null stays null."""
    return fold_case(F.regexp_replace(F.trim(c), " +", " "))


def normal_phone(c: Column) -> Column:
    """Digits only, with a leading country code 880 replaced by 0."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(digits.startswith("880"), F.concat(F.lit("0"), F.substring(digits, 4, 1 << 20))).otherwise(
        digits
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """customer_id, person_id (smallest id of the group), group_size for every record
    in a group of two or more with the same normalised name and the same phone and
    address as stored (two nulls are equal). Records with a null name take no part."""
    keyed = customers.where(F.col("customer_name").isNotNull()).select(
        "customer_id", normal_text(F.col("customer_name")).alias("_name"), "cell_phone", "address"
    )
    keys = ["_name", "cell_phone", "address"]
    groups = (
        keyed.groupBy(*keys)
        .agg(F.min("customer_id").alias("person_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    g = groups.alias("g")
    k = keyed.alias("k")
    cond = [F.col(f"k.{c}").eqNullSafe(F.col(f"g.{c}")) for c in keys]
    return k.join(g, cond).select("k.customer_id", "g.person_id", "g.group_size")


def _links(customers: DataFrame) -> DataFrame:
    """(customer_id, link key) pairs: one key per non-empty phone, one per non-null
    name-and-address pair."""
    phone = normal_phone(F.col("cell_phone"))
    name = normal_text(F.col("customer_name"))
    address = normal_text(F.col("address"))
    by_phone = customers.select(
        "customer_id", F.concat(F.lit("p:"), phone).alias("key")
    ).where(phone.isNotNull() & (F.length(phone) > 0))
    by_place = customers.where(name.isNotNull() & address.isNotNull()).select(
        "customer_id", F.to_json(F.array(F.lit("n"), name, address)).alias("key")
    )
    return by_phone.unionByName(by_place).distinct()


def resolve_customers(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in its cluster), cluster_size."""
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    links = cut_lineage(_links(customers))
    labels = cut_lineage(ids.withColumn("label", F.col("customer_id")))
    while True:
        key_label = links.join(labels, "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = (
            links.join(key_label, "key")
            .groupBy("customer_id")
            .agg(F.min("key_label").alias("offer"))
        )
        stepped = labels.join(offered, "customer_id", "left").select(
            "customer_id",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("_new"),
        )
        # Pointer jumping: a record's label is an id of its own cluster, so the
        # label that record holds is a valid, often smaller, label as well. This
        # halves long chains every round instead of shortening them by one link.
        parent = labels.select(F.col("customer_id").alias("_new"), F.col("label").alias("_jump"))
        nxt = cut_lineage(
            stepped.join(parent, "_new", "left").select(
                "customer_id",
                F.least(F.col("_new"), F.coalesce(F.col("_jump"), F.col("_new"))).alias("label"),
                (F.least(F.col("_new"), F.coalesce(F.col("_jump"), F.col("_new"))) < F.col("label")).alias(
                    "_moved"
                ),
            )
        )
        moved = nxt.where(F.col("_moved")).limit(1).count()
        labels = nxt.drop("_moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
