"""Declared schemas of the order-entry extracts the warehouse loads read.

Each extract arrives as one Parquet dataset per table. The loads depend on these exact column names and types, so
they are declared here once and enforced at read time instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
AMOUNT = T.DecimalType(38, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "src_customer": _schema(
        ("customer_id", T.LongType()),
        ("person_id", T.LongType()),
        ("store_id", T.LongType()),
        ("territory_id", T.IntegerType()),
        ("account_number", T.StringType()),
        ("modified_date", T.TimestampNTZType()),
    ),
    "src_person": _schema(
        ("business_entity_id", T.LongType()),
        ("person_type", T.StringType()),
        ("title", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email_promotion", T.IntegerType()),
        ("modified_date", T.TimestampNTZType()),
    ),
    "src_product": _schema(
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("product_number", T.StringType()),
        ("make_flag", T.BooleanType()),
        ("finished_goods_flag", T.BooleanType()),
        ("color", T.StringType()),
        ("safety_stock_level", T.IntegerType()),
        ("reorder_point", T.IntegerType()),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("size", T.StringType()),
        ("weight", T.DecimalType(8, 2)),
        ("days_to_manufacture", T.IntegerType()),
        ("product_line", T.StringType()),
        ("product_subcategory_id", T.IntegerType()),
        ("sell_start_date", T.TimestampNTZType()),
        ("sell_end_date", T.TimestampNTZType()),
        ("discontinued_date", T.TimestampNTZType()),
        ("rowguid", T.StringType()),
        ("modified_date", T.TimestampNTZType()),
    ),
    "src_order_header": _schema(
        ("sales_order_id", T.LongType()),
        ("revision_number", T.IntegerType()),
        ("order_date", T.TimestampNTZType()),
        ("due_date", T.TimestampNTZType()),
        ("ship_date", T.TimestampNTZType()),
        ("status", T.IntegerType()),
        ("online_order_flag", T.BooleanType()),
        ("sales_order_number", T.StringType()),
        ("customer_id", T.LongType()),
        ("territory_id", T.IntegerType()),
        ("comment", T.StringType()),
        ("modified_date", T.TimestampNTZType()),
    ),
    "src_order_detail": _schema(
        ("sales_order_detail_id", T.LongType()),
        ("sales_order_id", T.LongType()),
        ("carrier_tracking_number", T.StringType()),
        ("order_qty", T.IntegerType()),
        ("product_id", T.LongType()),
        ("special_offer_id", T.IntegerType()),
        ("unit_price", MONEY),
        ("unit_price_discount", MONEY),
        ("line_total", AMOUNT),
        ("modified_date", T.TimestampNTZType()),
    ),
    "product_changes": _schema(
        ("change_id", T.LongType()),
        ("batch_id", T.IntegerType()),
        ("changed_at", T.TimestampNTZType()),
        ("op", T.StringType()),
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("list_price", MONEY),
    ),
    "customer_changes": _schema(
        ("change_id", T.LongType()),
        ("batch_id", T.IntegerType()),
        ("changed_at", T.TimestampNTZType()),
        ("op", T.StringType()),
        ("customer_id", T.LongType()),
        ("person_id", T.LongType()),
        ("store_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
    ),
}

# The column that identifies one row of each extract. Order lines and change rows may arrive more than once; their
# copies are identical, so this column also identifies a distinct row there.
SOURCE_KEYS: dict[str, str] = {
    "src_customer": "customer_id",
    "src_person": "business_entity_id",
    "src_product": "product_id",
    "src_order_header": "sales_order_id",
    "src_order_detail": "sales_order_detail_id",
    "product_changes": "change_id",
    "customer_changes": "change_id",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
