"""Spark-native reporting marts for a pay-later shop platform and a bank card portfolio.

The package turns raw landing tables (orders, goods, scores, points, validator runs, card
extracts) into typed reporting tables.  Every job is a lazy DataFrame plan: typed reads are
regex-guarded casts, enrichments are equi-joins, per-key choices are aggregations, and the
few iterative or stateful jobs (contact clusters, streams) use Spark's own checkpointing.

Subpackages:
    functions  -- Column -> Column rules: tolerant parsing, JSON features, bands, grades.
    operators  -- DataFrame -> DataFrame building blocks: first-in-file-order, exact
                  percentile rank, connected components, audits.
    sources    -- table and CSV readers, sinks that replace outputs atomically.
    plans      -- the reporting queries and the four data products.
    streaming  -- incremental counts and upserts over appended rows.
"""

RUN_DATE = "2026-01-15"
