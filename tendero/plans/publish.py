"""Publishing reports A, B and C to a results database, and the file round trips.

``conform_*`` give each report the column types of its published table. Money
and statistics are rounded half away from zero to cents; means are rounded from
their exact decimal total and count with integer arithmetic,

    cents = sign(t) * ((2 * |t_cents| + n) div (2 * n)),

so a mean that falls exactly on half a cent is never lost to a binary double.
The analytics job builds the sales fact once, persists it for the three
reports and replaces each published table in turn.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.plans.fact import sales_fact
from tendero.plans.reports import daily_top_products, monthly_product_kpis, store_outliers
from tendero.plans.synth import GENERATED_TABLES, generated_sales_inputs, read_generated, synthetic_data_job
from tendero.schemas import PUBLISHED_LENGTHS, PUBLISHED_TYPES, RAW_TABLES
from tendero.session import materialize, scratch_location
from tendero.sources.csv import read_csv, write_csv
from tendero.sources.jdbc import (DERBY_DRIVER, connection_properties, derby_memory_url, read_jdbc,
                                  write_jdbc)
from tendero.sources.tables import load_tables, read_table, sales_inputs

MONEY = "decimal(15,2)"
PUBLISHED = ["consulta_a_top_productos", "consulta_b_kpis_mensuales", "consulta_c_outliers"]


def mean_cents(total: str, count: str) -> Column:
    """Exact mean total / count rounded half away from zero to cents; null when count is 0."""
    tc = f"CAST({total} * 100 AS DECIMAL(38,0))"
    q = F.expr(f"(abs({tc}) * 2 + {count}) div ({count} * 2)")
    signed = F.when(F.expr(f"{tc} < 0"), -q).otherwise(q)
    return F.when(F.col(count) > 0, (signed.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY))


def cents(col: str) -> Column:
    """Round half away from zero to cents and type as decimal(15,2)."""
    return F.round(F.col(col), 2).cast(MONEY)


def conform(df: DataFrame, columns: list[tuple[str, "T.DataType"]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared types.

    Decimal targets are rounded half away from zero to their scale first, so a
    double statistic becomes a decimal the same way in every engine.
    """
    out = []
    for name, dtype in columns:
        c = F.col(name)
        if isinstance(dtype, T.DecimalType):
            c = F.round(c, dtype.scale)
        out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def preview(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """First ``n`` rows; repeatable when ``order_by`` gives a total order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def conform_top_products(a: DataFrame) -> DataFrame:
    return conform(a, PUBLISHED_TYPES["consulta_a_top_productos"])


def conform_monthly_kpis(b: DataFrame) -> DataFrame:
    """Report B typed for publishing; needs the ``_n`` count kept by monthly_product_kpis."""
    return b.select("mes", F.col("product_id").cast("bigint"), F.col("clientes_unicos").cast("int"),
                    F.col("num_pedidos").cast("int"), mean_cents("total_mensual", "_n").alias("ticket_medio"),
                    cents("total_mensual").alias("total_mensual"))


def conform_outliers(c: DataFrame) -> DataFrame:
    """Report C typed for publishing; needs the ``_n`` and ``_s`` frame sums."""
    return c.select(F.col("store_id").cast("bigint"), "order_date", cents("ventas_dia").alias("ventas_dia"),
                    F.coalesce(mean_cents("_s", "_n"), F.lit(0).cast(MONEY)).alias("media_30d"),
                    cents("desviacion_30d").alias("desviacion_30d"), "is_outlier")


def published_reports(fact: DataFrame) -> dict[str, DataFrame]:
    """The three result tables, conformed, keyed by table name."""
    return {
        "consulta_a_top_productos": conform_top_products(daily_top_products(fact)),
        "consulta_b_kpis_mensuales": conform_monthly_kpis(monthly_product_kpis(fact, keep_counts=True)),
        "consulta_c_outliers": conform_outliers(store_outliers(fact, keep_sums=True)),
    }


def published_types_conform(fact: DataFrame) -> DataFrame:
    """The runtime type of every column of the conformed tables, read off their rows.

    Each conformed table is evaluated in full and ``typeof`` of each column is
    collected with a distinct aggregate, so the listing reflects what would be
    written, not only the declared plan.
    """
    parts = []
    for name, df in published_reports(fact).items():
        cells = [F.struct(F.lit(c).alias("column_name"), F.typeof(F.col(c)).alias("data_type"))
                 for c in df.columns]
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("_c"))
                       .select("table_name", "_c.column_name", "_c.data_type").distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish(reports: dict[str, DataFrame], url: str, props: dict) -> None:
    """Replace each published table with its conformed rows, one table after the other.

    A report is computed and written by all executors first, so that the limit on
    database connections slows only the transfer of its rows.
    """
    for table, df in reports.items():
        write_jdbc(materialize(df, table), url, table, props, mode="overwrite")


def read_published(spark: SparkSession, url: str, props: dict, table: str, tasks: int = 8) -> DataFrame:
    """A published table, read in ``tasks`` ranges of its product or store id."""
    key = next(c for c, _ in PUBLISHED_TYPES[table] if c in ("product_id", "store_id"))
    return read_jdbc(spark, url, table, props, partition_column=key, num_partitions=tasks)


def target_from_env(url: str | None, user_var: str = "RESULTS_DB_USER",
                    password_var: str = "RESULTS_DB_PASSWORD") -> tuple[str, dict]:
    """Results database URL and properties.

    With a URL, the credentials come from the named environment variables and
    missing ones stop the job. Without a URL the job publishes to a private
    in-memory Derby database of its own JVM, with credentials made for it.
    """
    if url is None:
        return derby_memory_url(), connection_properties("tendero", os.urandom(8).hex(), DERBY_DRIVER)
    return url, connection_properties(os.environ.get(user_var), os.environ.get(password_var))


def sales_analytics(spark: SparkSession, order_lines: DataFrame, order_headers: DataFrame,
                    products: DataFrame, url: str, props: dict) -> DataFrame:
    """Build the fact once, compute reports A, B and C, publish them; returns row counts."""
    fact = sales_fact(order_lines, order_headers, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(published_reports(fact), url, props)
    finally:
        fact.unpersist()
    return published_counts(spark, url, props)


def published_counts(spark: SparkSession, url: str, props: dict, tables=PUBLISHED) -> DataFrame:
    """Row count of each published table as stored in the results database."""
    rows = [(t, read_jdbc(spark, url, t, props).count()) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def results_readback(spark: SparkSession, url: str, props: dict, show: int = 5) -> DataFrame:
    """Read each published table back whole, print ``show`` rows of each, return row counts.

    A count alone would fetch no column, so the rows are first copied in full.
    """
    counts = []
    for table in PUBLISHED:
        df = materialize(read_published(spark, url, props, table), f"{table}_read")
        if show:
            df.show(show, truncate=False)
        counts.append((table, df.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _fits(column: str, dtype: T.DataType) -> Column:
    """Whether a report's value can be stored in its published column; nulls can."""
    value = F.col(column)
    if column in PUBLISHED_LENGTHS:
        fits = F.char_length(value) <= PUBLISHED_LENGTHS[column]
    elif isinstance(dtype, T.DecimalType):
        fits = F.abs(F.round(value, dtype.scale)) < F.lit(Decimal(10) ** (dtype.precision - dtype.scale))
    elif isinstance(dtype, T.IntegerType):
        fits = value.cast("bigint").between(-2 ** 31, 2 ** 31 - 1)
    else:
        fits = F.lit(True)
    return F.coalesce(fits, F.lit(True))


def results_schema_publish(spark: SparkSession, fact: DataFrame, url: str, props: dict, rejects: str) -> DataFrame:
    """Publish reports A, B and C with declared types and text lengths; keep aside rows that do not fit.

    A row with a text too long or a number out of range goes unchanged to
    ``<rejects>/<table>``; nothing is cut. Returns each column with its declared
    type and the number of report rows whose value does not fit it.
    """
    reports = {
        "consulta_a_top_productos": (daily_top_products(fact), conform_top_products),
        "consulta_b_kpis_mensuales": (monthly_product_kpis(fact, keep_counts=True), conform_monthly_kpis),
        "consulta_c_outliers": (store_outliers(fact, keep_sums=True), conform_outliers),
    }
    listing = []
    for table, (report, typed) in reports.items():
        columns = dict(PUBLISHED_TYPES[table])
        checks = {c: _fits(c, t) for c, t in columns.items()}
        report = materialize(report.withColumn("_fits", F.struct(*[f.alias(c) for c, f in checks.items()])), table)
        whole = F.expr(" AND ".join(f"_fits.{c}" for c in columns))
        text = next(c for c in columns if c in PUBLISHED_LENGTHS)  # each table has one text column
        declared = f"varchar({PUBLISHED_LENGTHS[text]})"
        rows = typed(report.filter(whole))
        write_jdbc(rows.filter(F.col(text).isNotNull()), url, table, props, column_types=f"{text} {declared}")
        # Spark sends a null text as a null of the large-text type, which some databases refuse for a varchar.
        write_jdbc(rows.filter(F.col(text).isNull()).drop(text), url, table, props, mode="append")
        report.filter(~whole).select(*columns).write.parquet(f"{rejects.rstrip('/')}/{table}")
        misfits = report.agg(*[F.count_if(~F.col(f"_fits.{c}")).alias(c) for c in columns]).first()
        listing += [(table, c, declared if c == text else t.simpleString(), misfits[c]) for c, t in columns.items()]
    return spark.createDataFrame(listing, "table_name string, column_name string, declared_type string, misfits bigint")


def generated_data_reports(spark: SparkSession, generated: str, url: str, props: dict) -> DataFrame:
    """Run and publish the reports on generated CSV tables; rows and revenue of every table.

    The revenue of the published tables is read back from the database, so it
    can be compared with that of the generated lines.
    """
    rows = []
    for name in GENERATED_TABLES:
        table = read_generated(spark, generated, name)
        amount = F.col("quantity") * F.col("unit_price") if name == "order_items" else F.lit(None)
        rows.append((name, *table.agg(F.count("*"), F.sum(amount.cast("decimal(26,2)")).cast("decimal(38,2)")).first()))
    sales_analytics(spark, *generated_sales_inputs(spark, generated), url, props)
    for table, column in zip(PUBLISHED, ("importe_total", "total_mensual", "ventas_dia")):
        published = read_published(spark, url, props, table)
        rows.append((table, *published.agg(F.count("*"), F.sum(column).cast("decimal(38,2)")).first()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, revenue decimal(38,2)")


def jdbc_publish_roundtrip(spark: SparkSession, fact: DataFrame, url: str, props: dict,
                           table: str = "consulta_c_outliers") -> DataFrame:
    """Publish conformed report C twice (replacing), then read the table back whole."""
    rows = materialize(conform_outliers(store_outliers(fact, keep_sums=True)), table)
    write_jdbc(rows, url, table, props, mode="overwrite")
    write_jdbc(rows, url, table, props, mode="overwrite")
    return read_jdbc(spark, url, table, props)


def published_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of report A by order_date (null first) then product_id."""
    return preview(daily_top_products(fact), n, [F.col("order_date").asc_nulls_first(), F.col("product_id").asc()])


# ------------------------------------------------------------------ files
ROUNDTRIP_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                     "loaded_at"]


def csv_table_roundtrip(spark: SparkSession, df: DataFrame, location: str, name: str,
                        columns: list[str]) -> DataFrame:
    """Write ``df`` as CSV in the given column order and read it back with declared types."""
    path = write_csv(df, location, name, columns)
    schema = df.select(*columns).schema
    return read_csv(spark, path, schema=schema)


def prefix_tables_load(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """Row count and declared column count of each named table under ``base``."""
    tables = load_tables(spark, base, names)
    rows = [(n, tables[n].count(), len(RAW_TABLES[n].fields)) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def inferred_types(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """Read CSV tables under ``base`` inferring types from the text, as a schema listing.

    One row per (table_name, column_name): the inferred type, the declared one
    and the row count; inference runs a full pass over each table's text.
    """
    rows = []
    for name in names:
        df = read_csv(spark, f"{base.rstrip('/')}/{name}.csv", infer=True)
        declared = {f.name: f.dataType.simpleString() for f in RAW_TABLES[name].fields}
        count = df.count()
        for f in df.schema.fields:
            rows.append((name, f.name, f.dataType.simpleString(), declared.get(f.name), count))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, inferred_type string, declared_type string, rows bigint")


# ------------------------------------------------------------------ jobs
def sales_analytics_job(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    target, props = target_from_env(url)
    return sales_analytics(spark, *sales_inputs(spark, base), target, props)


def results_readback_job(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    target, props = target_from_env(url)
    if url is None:
        sales_analytics(spark, *sales_inputs(spark, base), target, props)
    return results_readback(spark, target, props)


def results_schema_publish_job(spark: SparkSession, base: str, url: str | None = None,
                               rejects: str | None = None) -> DataFrame:
    target, props = target_from_env(url)
    return results_schema_publish(spark, sales_fact(*sales_inputs(spark, base)), target, props,
                                  rejects or scratch_location(spark, "rejected_results"))


def generated_data_reports_job(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """Generate tables as large as those under ``base``, then report on them."""
    generated = scratch_location(spark, "generated")
    synthetic_data_job(spark, base, generated)
    return generated_data_reports(spark, generated, *target_from_env(url))


def published_types_conform_job(spark: SparkSession, base: str) -> DataFrame:
    return published_types_conform(sales_fact(*sales_inputs(spark, base)))


def jdbc_publish_roundtrip_job(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    target, props = target_from_env(url)
    return jdbc_publish_roundtrip(spark, sales_fact(*sales_inputs(spark, base)), target, props)


def published_preview_job(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return published_preview(sales_fact(*sales_inputs(spark, base)), n)


def csv_table_roundtrip_job(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    location = location or scratch_location(spark, "csv_roundtrip") + "/"
    return csv_table_roundtrip(spark, read_table(spark, base, "order_lines"), location, "order_lines",
                               ROUNDTRIP_COLUMNS)


PREFIX_TABLES = ["shoppers", "products", "stores", "order_headers", "order_lines"]


def prefix_tables_load_job(spark: SparkSession, base: str) -> DataFrame:
    return prefix_tables_load(spark, base + "/", PREFIX_TABLES)


# ------------------------------------------------------------------ check SQL
PUBLISHED_TYPES_CONFORM_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{dtype.simpleString()}' AS data_type"
    for table, cols in PUBLISHED_TYPES.items() for col, dtype in cols)

PREFIX_TABLES_LOAD_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, CAST({len(RAW_TABLES[n].fields)} AS INTEGER) "
    f"AS column_count FROM {n}" for n in PREFIX_TABLES)

CSV_TABLE_ROUNDTRIP_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount, loaded_at FROM order_lines
"""


def _preview_sql() -> str:
    from tendero.plans.reports import DAILY_TOP_PRODUCTS_SQL

    return ("SELECT * FROM (" + DAILY_TOP_PRODUCTS_SQL
            + ") ORDER BY order_date ASC NULLS FIRST, product_id ASC LIMIT 5")


def _roundtrip_sql() -> str:
    from tendero.plans.reports import STORE_DAILY_SALES_SQL

    return """
WITH d AS (""" + STORE_DAILY_SALES_SQL + """),
w AS (SELECT *, count(ventas_dia) OVER f AS n, sum(ventas_dia) OVER f AS s,
             sum(CAST(ventas_dia AS DECIMAL(18,2)) * CAST(ventas_dia AS DECIMAL(18,2))) OVER f AS q
      FROM d WINDOW f AS (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT store_id, order_date, CAST(coalesce(ventas_dia, 0) AS DECIMAL(15,2)) AS ventas_dia,
       CAST(CASE WHEN n > 0 THEN sign(s) * ((abs(CAST(s * 100 AS HUGEINT)) * 2 + n) // (2 * n)) / 100.0
            ELSE 0 END AS DECIMAL(15,2)) AS media_30d,
       CAST(round(coalesce(CASE WHEN n > 1 THEN sqrt(greatest(CAST(n * q - s * s AS DOUBLE), 0)
                                              / CAST(n * (n - 1) AS DOUBLE)) END, 0), 2) AS DECIMAL(15,2))
           AS desviacion_30d,
       CASE WHEN ventas_dia IS NOT NULL AND n > 1 AND n * ventas_dia - s > 0
                 AND (n * ventas_dia - s) * (n * ventas_dia - s) * (n - 1) > 4 * n * (n * q - s * s)
            THEN 'SI' ELSE 'NO' END AS is_outlier
FROM w
"""


PUBLISHED_PREVIEW_SQL = _preview_sql()
JDBC_PUBLISH_ROUNDTRIP_SQL = _roundtrip_sql()
