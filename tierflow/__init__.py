"""Incremental lakehouse processing of repeatedly scraped forum posts on Spark.

Landing snapshots are checked against declarative rules (bad rows quarantined
with their reasons), merged into a typed current-state table that only changes
when a post's metrics change, published as a change feed, and folded into a
star schema. Every step is a DataFrame operator over plain Parquet, usable in
batch form or inside Structured Streaming micro-batches.
"""
