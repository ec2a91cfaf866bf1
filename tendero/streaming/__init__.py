"""Structured Streaming jobs: line ingest, current orders, the signed sales-fact changelog and its
views, outlier alerts and delivery ingest."""
