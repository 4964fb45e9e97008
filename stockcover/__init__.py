"""stockcover: inventory coverage from material-planning ledgers, on Spark.

The library turns an exported planning report (or a stored ledger table) into
per-material projected stock under five supply and demand scenarios, finds the
first date each scenario runs out, reconciles the computed balances with the
planning system's own figures and produces chart-ready timeline tables.

Layout:
    sources/    readers and writers (report text, tables, exports, stored tables)
    functions/  column expressions (signed quantities, dates, text cleaning)
    operators/  reusable DataFrame operators (skew-safe running sums, global
                positions, interval clipping)
    plans/      the planning logic: ledger, balances, coverage, reconciliation,
                timeline, schedules and the analytical reports built on them
    streaming/  Structured Streaming ingest and incremental maintenance
    jobs/       one function per published query, taking (spark, tables_dir)
"""

__all__ = ["rules"]
