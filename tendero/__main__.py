"""Command line for the scheduled jobs.

    python -m tendero analytics --source s3a://bucket/raw --url jdbc:mysql://host/db
    python -m tendero deliveries --source s3a://bucket/raw --state s3a://bucket/state/deliveries
    python -m tendero refresh --source s3a://bucket/raw --state s3a://bucket/state/reports --url jdbc:mysql://host/db
    python -m tendero synthetic --out s3a://bucket/synthetic --orders 4000 --customers 500

On a cluster: ``spark-submit --py-files tendero.zip tendero/__main__.py ...``.

``analytics`` reads the raw tables under ``--source`` (Parquet, or CSV with
``--format csv``, or what ``synthetic`` wrote with ``--format generated``), builds the sales fact once and replaces the three result
tables; the database user and password come from RESULTS_DB_USER and
RESULTS_DB_PASSWORD and the job stops if either is missing. ``deliveries`` applies raw CSV deliveries batch by batch
and can be stopped and rerun with the same ``--state``. ``refresh`` merges the deliveries into the tables under
``--state``, brings the three result tables up to date and shows what changed. ``synthetic`` writes
CSV tables of generated customers, products, stores, orders and lines.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tendero")
    sub = parser.add_subparsers(dest="command", required=True)

    a = sub.add_parser("analytics", help="build the sales fact and publish reports A, B and C")
    a.add_argument("--source", required=True)
    a.add_argument("--format", default="parquet", choices=["parquet", "csv", "generated"])
    a.add_argument("--url", required=True, help="JDBC URL of the results database")

    d = sub.add_parser("deliveries", help="apply raw CSV deliveries batch by batch")
    d.add_argument("--source", required=True)
    d.add_argument("--state", required=True, help="folder holding the load log and merged tables")

    r = sub.add_parser("refresh", help="merge deliveries and bring the published reports up to date")
    r.add_argument("--source", required=True)
    r.add_argument("--state", required=True, help="folder holding the merged tables and the reports")
    r.add_argument("--url", required=True, help="JDBC URL of the results database")

    s = sub.add_parser("synthetic", help="generate synthetic tables as CSV")
    s.add_argument("--out", required=True)
    s.add_argument("--customers", type=int, default=500)
    s.add_argument("--products", type=int, default=150)
    s.add_argument("--stores", type=int, default=10)
    s.add_argument("--orders", type=int, default=4000)
    s.add_argument("--seed", type=int, default=42)
    s.add_argument("--as-of", type=dt.date.fromisoformat, default=None)

    args = parser.parse_args(argv)

    from tendero.session import build_session

    spark = build_session(f"tendero-{args.command}")
    try:
        if args.command == "analytics":
            from tendero.plans.publish import sales_analytics, target_from_env
            from tendero.plans.synth import generated_sales_inputs
            from tendero.sources.tables import sales_inputs

            url, props = target_from_env(args.url)
            tables = (generated_sales_inputs(spark, args.source) if args.format == "generated"
                      else sales_inputs(spark, args.source, args.format))
            sales_analytics(spark, *tables, url, props).show(truncate=False)
        elif args.command == "deliveries":
            from tendero.plans.deliveries import restartable_delivery_load
            from tendero.sources.tables import read_table

            tables = [read_table(spark, args.source, n) for n in ("order_headers", "order_lines", "delivery_lines")]
            restartable_delivery_load(spark, *tables, args.state).orderBy("received_at").show(truncate=False)
        elif args.command == "refresh":
            from tendero.plans.report_refresh import delivery_report_refresh_job

            delivery_report_refresh_job(spark, args.source, args.state, args.url).show(truncate=False)
        else:
            from tendero.plans.synth import DEFAULT_AS_OF, synthetic_data

            synthetic_data(spark, args.out, args.customers, args.products, args.stores, args.orders,
                           args.seed, args.as_of or DEFAULT_AS_OF).show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
