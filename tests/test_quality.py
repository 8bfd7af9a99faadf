"""Integrity checks and jobs built from order details, compared with plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from stockledger.operators import quality as Q
from stockledger.plans import jobs as J
from tests.oracle import assert_same

CASES = {
    "check_primary_key": (J.check_primary_key, Q.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (J.check_foreign_key, Q.CHECK_FOREIGN_KEY_SQL),
    "check_not_null": (J.check_not_null, Q.CHECK_NOT_NULL_SQL),
    "check_length": (J.check_length, Q.CHECK_LENGTH_SQL),
    "check_phone_prefix": (J.check_phone_prefix, Q.CHECK_PHONE_PREFIX_SQL),
    "integrity_summary": (J.integrity_summary, Q.INTEGRITY_SUMMARY_SQL),
    "load_master_data": (J.load_master_data, Q.LOAD_MASTER_DATA_SQL),
    "order_invoice": (J.order_invoice, J.ORDER_INVOICE_SQL),
    "order_shipment": (J.order_shipment, J.ORDER_SHIPMENT_SQL),
    "product_snapshot": (J.product_snapshot, J.PRODUCT_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)


def test_phone_rule_on_planted_rows(spark):
    # Made-up phone numbers for the test.
    customers = spark.createDataFrame(
        [Row(customer_id=1, cell_phone="0181"), Row(customer_id=2, cell_phone="0191"),
         Row(customer_id=3, cell_phone=None), Row(customer_id=4, cell_phone=" 0171"),
         Row(customer_id=5, cell_phone="")],
        "customer_id long, cell_phone string",
    )
    got = {r.customer_id for r in Q.check_phone_prefix(customers).collect()}
    assert got == {2, 4, 5}


def test_master_rejection_reasons(spark):
    # Made-up supplier rows: a duplicate id, a null address and a long name.
    suppliers = spark.createDataFrame(
        [(1, "Rhona", "Birch Row"), (1, "Ragna", "Elm Row"), (2, "Fenna", None),
         (3, "A name far longer than fifteen", "Cedar Row"), (4, "Ok   ", "Elm Row")],
        "supplier_id long, supplier_name string, address string",
    )
    rows = {r.supplier_id: sorted(r.reasons) for r in Q.master_rejections("suppliers", suppliers).collect()
            if r.supplier_id != 1}
    assert rows == {2: ["null_address"], 3: ["too_long_supplier_name"], 4: []}
    dup = [r.reasons for r in Q.master_rejections("suppliers", suppliers).collect() if r.supplier_id == 1]
    assert dup == [["duplicate_key"], ["duplicate_key"]]


def test_sorted_write_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = J.sorted_write(spark, data_dir)
    ids = [r.shipment_id for r in out.collect()]
    assert ids == sorted(ids)
    assert_same(out, data_dir, "SELECT * FROM shipments")
