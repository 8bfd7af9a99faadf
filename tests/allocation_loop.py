"""Stock allocation as a plain loop, to compare results with."""

from __future__ import annotations

from stockledger.schemas import ACCEPTED, DEFAULT_POLICY, PROMO_SHORTAGE, SHORTAGE, UNKNOWN_CUSTOMER, Policy


def allocation_oracle(requests_rows, units: dict, customers: set, policy: Policy = DEFAULT_POLICY):
    """The rule over (request_seq, product_id, customer_id, quantity) rows: returns {request_seq: (status, shipped, stock_after)}."""
    stock = dict(units)
    out = {}
    for seq, pid, cid, q in sorted(requests_rows, key=lambda r: r[0]):
        if cid is not None and cid not in customers:
            status, ship = UNKNOWN_CUSTOMER, 0
        elif pid not in stock or stock[pid] is None or q is None:
            status, ship = SHORTAGE, 0
        else:
            s = stock[pid]
            offer = pid == policy.offer_product_id and q >= policy.offer_min_quantity
            need = q + int(q / policy.free_per) if offer else q
            if q > s:
                status, ship = SHORTAGE, 0
            elif need <= s:
                status, ship = ACCEPTED, need
            else:
                status, ship = PROMO_SHORTAGE, 0
            stock[pid] = s - ship
        after = stock.get(pid) if pid in stock else None
        out[seq] = (status, ship, after)
    return out
