"""kassa: a Spark-native warehouse and point-in-time learning engine for a web shop.

The package turns six landed shop tables (customers, products, orders, order lines,
payment attempts and item returns, each holding every version its source sent) into
exact-decimal financial facts, daily and customer reports, leakage-free features and
repeat-purchase labels, a trained classifier with its evaluation, and data-quality
checks. Every step is a DataFrame function; Spark plans, partitions and shuffles it.

Layout:

- ``kassa.sources``: declared schemas, landed-table reads, current-row selection,
  keyed upserts, all-or-nothing publication, JDBC transfer.
- ``kassa.functions``: column expressions shared by the operators (normalisation,
  UTC dates, exact rounding, ratio helpers).
- ``kassa.operators``: staging, facts, marts, point-in-time features, checks and
  model evaluation, each a pure function of DataFrames.
- ``kassa.plans``: multi-step jobs (warehouse build, incremental refresh, loads,
  quality report, training report) and the per-query entry points.
- ``kassa.streaming``: Structured Streaming versions of the current-state tables.
"""
