"""CSV and JDBC round trips, declared types on publish and table loading."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tendero.plans import publish
from tendero.plans.fact import load_sales_fact
from tendero.schemas import ORDER_HEADERS, ORDER_LINES, PRODUCTS, PUBLISHED_TYPES
from tendero.sources.csv import read_csv, write_csv

ROWS = [
    (1, 10, 5, 2, Decimal("10.50"), 0.125, dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
    (1, 10, 5, 2, Decimal("10.50"), 0.125, dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
    (2, 10, 6, None, None, None, dt.datetime(2026, 1, 2, 23, 59, 59, 999999)),
    (3, 11, 7, -1, Decimal("0.05"), 0.0, dt.datetime(2025, 12, 31, 12, 0)),
]


def test_csv_roundtrip_keeps_rows_nulls_and_order(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, ORDER_LINES)
    cols = publish.ROUNDTRIP_COLUMNS
    back = publish.csv_table_roundtrip(spark, df, scratch_dir + "/", "order_lines", cols)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = spark.read.text(os.path.join(scratch_dir, "order_lines.csv"))
    header = text.filter(F.col("value").startswith("order_item_id")).first().value
    assert header == ",".join(cols)
    assert text.filter(F.col("value").contains("2026-01-01T00:00:00.000001Z")).count() == 2


def test_csv_written_in_the_given_column_order(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, ORDER_LINES)
    path = write_csv(df, scratch_dir, "t", ["discount", "order_item_id"])
    assert read_csv(spark, path, infer=True).columns == ["discount", "order_item_id"]


def test_mean_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("112.83"), 2), (Decimal("-0.05"), 2), (Decimal("35.00"), 3),
                                (Decimal("0.00"), 0)], "t decimal(38,2), n bigint")
    got = [r.m for r in df.select(publish.mean_cents("t", "n").alias("m")).collect()]
    assert got == [Decimal("56.42"), Decimal("-0.03"), Decimal("11.67"), None]


def test_published_tables_have_declared_types(spark, data_root):
    fact = load_sales_fact(spark, os.path.join(data_root, "sf0.001"))
    for table, df in publish.published_reports(fact).items():
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == \
            [(c, t.simpleString()) for c, t in PUBLISHED_TYPES[table]]


def test_prefix_load_rejects_missing_table(spark, data_root):
    base = os.path.join(data_root, "sf0.001") + "/"
    out = {r.table_name: (r.row_count, r.column_count)
           for r in publish.prefix_tables_load(spark, base, ["stores"]).collect()}
    assert out == {"stores": (60, 3)}
    with pytest.raises(Exception):
        publish.prefix_tables_load(spark, base, ["no_such_table"])


def test_csv_keeps_padding_empty_text_and_nulls(spark, data_root, scratch_dir):
    rows = [(1, " padded "), (2, ""), (3, None), (None, 'a "quoted", text'), (5, " ")]
    tables = {"texts": spark.createDataFrame(rows, "id long, text string")}
    for name in ("order_headers", "shoppers", "products", "delivery_lines"):
        tables[name] = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    for name, table in tables.items():
        back = read_csv(spark, write_csv(table, scratch_dir, name), table.schema)
        assert back.exceptAll(table).count() == table.exceptAll(back).count() == 0, name
