"""Declared schemas of the raw tables and of the published result tables.

Raw tables are read with these schemas instead of inferring types, so a scan
never needs an extra inference pass and every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", MONEY),
])

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DELIVERY_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "stores": STORES,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "delivery_lines": DELIVERY_LINES,
}

# Characters that the text columns of the published tables hold.
PUBLISHED_LENGTHS = {"product_name": 255, "mes": 10, "is_outlier": 5}

# Column types of the three published result tables, in column order.
PUBLISHED_TYPES: dict[str, list[tuple[str, T.DataType]]] = {
    "consulta_a_top_productos": [
        ("order_date", T.DateType()),
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("unidades", T.IntegerType()),
        ("importe_total", MONEY),
        ("ranking", T.IntegerType()),
    ],
    "consulta_b_kpis_mensuales": [
        ("mes", T.StringType()),
        ("product_id", T.LongType()),
        ("clientes_unicos", T.IntegerType()),
        ("num_pedidos", T.IntegerType()),
        ("ticket_medio", MONEY),
        ("total_mensual", MONEY),
    ],
    "consulta_c_outliers": [
        ("store_id", T.LongType()),
        ("order_date", T.DateType()),
        ("ventas_dia", MONEY),
        ("media_30d", MONEY),
        ("desviacion_30d", MONEY),
        ("is_outlier", T.StringType()),
    ],
}
