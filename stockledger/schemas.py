"""Declared schemas of the shop's tables and the constants of its business rules.

Every table is read with an explicit ``StructType``; nothing is inferred. Money
is ``decimal(19,4)``, times are timestamps without time zone, ids are 64-bit.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
ID = T.LongType()
QTY = T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", ID), ("category_name", T.StringType())),
    "brands": _schema(("brand_id", ID), ("brand_name", T.StringType())),
    "item_kinds": _schema(("item_id", ID), ("item_name", T.StringType())),
    "suppliers": _schema(
        ("supplier_id", ID), ("supplier_name", T.StringType()), ("address", T.StringType())
    ),
    "customers": _schema(
        ("customer_id", ID),
        ("customer_name", T.StringType()),
        ("cell_phone", T.StringType()),
        ("address", T.StringType()),
    ),
    "purchases": _schema(
        ("purchase_id", ID),
        ("supplier_id", ID),
        ("category_id", ID),
        ("brand_id", ID),
        ("item_id", ID),
        ("units", QTY),
        ("unit_price", MONEY),
        ("purchased_at", TS),
    ),
    "products": _schema(
        ("product_id", ID),
        ("product_name", T.StringType()),
        ("purchase_id", ID),
        ("units", QTY),
        ("retail_unit_price", MONEY),
    ),
    "sales_orders": _schema(
        ("order_id", ID),
        ("product_id", ID),
        ("customer_id", ID),
        ("quantity", QTY),
        ("ordered_at", TS),
    ),
    "order_details": _schema(
        ("order_detail_id", ID), ("order_id", ID), ("total_amount", MONEY)
    ),
    "invoices": _schema(
        ("invoice_id", ID),
        ("order_detail_id", ID),
        ("tax", T.StringType()),
        ("amount_including_tax", MONEY),
    ),
    "shipments": _schema(
        ("shipment_id", ID), ("order_detail_id", ID), ("delivery_date", T.DateType())
    ),
    "purchase_requests": _schema(
        ("request_seq", ID),
        ("requested_at", TS),
        ("operation", T.StringType()),
        ("purchase_id", ID),
        ("supplier_id", ID),
        ("category_id", ID),
        ("brand_id", ID),
        ("item_id", ID),
        ("units", QTY),
        ("unit_price", MONEY),
        ("product_name", T.StringType()),
    ),
    "order_requests": _schema(
        ("request_seq", ID),
        ("requested_at", TS),
        ("product_id", ID),
        ("customer_id", ID),
        ("quantity", QTY),
    ),
    "merged_customers": _schema(("customer_id", ID), ("merged_into", ID)),
    "product_snapshot": _schema(
        ("product_id", ID), ("product_name", T.StringType()), ("units", QTY), ("retail_unit_price", MONEY)
    ),
    "sales_totals": _schema(
        ("ordered_product_id", T.LongType()), ("product_name", T.StringType()), ("amount_of_order", T.LongType()),
        ("price", MONEY), ("total_amount", MONEY),
    ),
    "closings": _schema(
        ("trade_date", T.DateType()),
        ("purchases", T.LongType()),
        ("units_bought", T.LongType()),
        ("orders", T.LongType()),
        ("refused", T.LongType()),
        ("units_shipped", T.LongType()),
        ("revenue", MONEY),
        ("closing_units", T.LongType()),
    ),
}

# Primary keys as declared; shipments declares none.
PRIMARY_KEYS: dict[str, str] = {
    "categories": "category_id",
    "brands": "brand_id",
    "item_kinds": "item_id",
    "suppliers": "supplier_id",
    "customers": "customer_id",
    "purchases": "purchase_id",
    "products": "product_id",
    "sales_orders": "order_id",
    "order_details": "order_detail_id",
}

# Foreign keys: (child table, column, parent table); the parent column has the same name.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("purchases", "supplier_id", "suppliers"),
    ("purchases", "category_id", "categories"),
    ("purchases", "brand_id", "brands"),
    ("purchases", "item_id", "item_kinds"),
    ("products", "purchase_id", "purchases"),
    ("sales_orders", "product_id", "products"),
    ("sales_orders", "customer_id", "customers"),
    ("order_details", "order_id", "sales_orders"),
    ("shipments", "order_detail_id", "order_details"),
]

# Columns the schema declares NOT NULL, beyond the keys.
MANDATORY: dict[str, list[str]] = {
    "suppliers": ["supplier_name", "address"],
    "categories": ["category_name"],
    "brands": ["brand_name"],
    "item_kinds": ["item_name"],
    "customers": ["customer_name", "address"],
    "products": ["product_name"],
}

# Declared string lengths in characters: (table, column, limit).
LENGTH_LIMITS: list[tuple[str, str, int]] = [
    ("suppliers", "supplier_name", 15),
    ("suppliers", "address", 50),
    ("categories", "category_name", 20),
    ("brands", "brand_name", 20),
    ("item_kinds", "item_name", 20),
    ("customers", "customer_name", 20),
    ("customers", "cell_phone", 15),
    ("customers", "address", 50),
    ("products", "product_name", 20),
    ("purchase_requests", "product_name", 20),
]

# Cell phones must start with one of these prefixes.
PHONE_PREFIXES: tuple[str, ...] = ("016", "017", "018")

MASTER_TABLES: tuple[str, ...] = ("suppliers", "categories", "brands", "item_kinds", "customers")


@dataclass(frozen=True)
class Policy:
    """The shop's business constants.

    markup: retail price is cost plus this fraction (5%).
    tax_rate / tax_label: invoices add 15% and carry the label '15%'.
    offer_product_id: the product with the free-unit offer.
    offer_min_quantity: the offer applies from this quantity on.
    free_per: one free unit per this many bought.
    delivery_days: shipments arrive this many calendar days after the order.
    name_length: product names are cut to this many characters.
    """

    markup: Decimal = Decimal("0.05")
    tax_rate: Decimal = Decimal("0.15")
    tax_label: str = "15%"
    offer_product_id: int = 2
    offer_min_quantity: int = 2
    free_per: int = 2
    delivery_days: int = 3
    name_length: int = 20


DEFAULT_POLICY = Policy()

# Messages of the order insert notice, exactly as the shop prints them.
OFFER_MESSAGE = "Congratulation !! You have got free product with purchased quantity !!!"
NO_OFFER_MESSAGE = "You have purchse product with no free offer !!!"

# Price band labels, exactly as the shop's report spells them.
BAND_ABOVE = "The Unit Price is grater than 400"
BAND_BELOW = "The Unit Price is less than 400"

# Order outcome statuses.
ACCEPTED = "accepted"
UNKNOWN_CUSTOMER = "unknown_customer"
SHORTAGE = "shortage_or_unknown_product"
PROMO_SHORTAGE = "promo_shortage"
