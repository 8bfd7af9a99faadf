"""Physical plans: no Python UDFs in reports, no full table on one partition, no
nested-loop joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from stockledger.plans import jobs as J

# The batch jobs, by name; stream jobs run their plans inside micro-batches.
JOBS = sorted(
    name
    for name in dir(J)
    if not name.startswith("_")
    and callable(getattr(J, name))
    and getattr(getattr(J, name), "__module__", "") == J.__name__
    and name not in {
        "invoices_from_details", "shipments_from_details", "order_intake_stream",
        "order_request_stream", "hourly_order_volume_stream", "purchase_request_stream",
    }
)
# Jobs whose own sequential step is an Arrow-batched mapInPandas pass.
ORDERED_PASSES = {"order_allocate_stock", "stockout_products"}


def _plan(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("simple")
    return buf.getvalue().splitlines()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    lines = _plan(getattr(J, name)(spark, f"{data_root}/sf0.001"))
    text = "\n".join(lines)
    assert "BatchEvalPython" not in text, "row-at-a-time Python UDF"
    assert "ArrowEvalPython" not in text, "scalar Python UDF"
    if name not in ORDERED_PASSES:
        assert "MapInPandas" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in below, f"a whole input moves to one partition: {line.strip()}"
