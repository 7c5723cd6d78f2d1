"""tidemark: incremental, layered analytics on market quotes with PySpark.

Raw quote API responses are parsed into typed tables, kept current with
keyed upserts, insert-only merges and change-data-capture, carried through
landing, bronze, silver and gold layers with checkpointed Structured
Streaming, and summarised as trailing price means and percentage
deviations from them.

Everything is a DataFrame-to-DataFrame operator over plain Parquet tables:

- ``tidemark.functions``  column expressions (time zones, exact rounding)
- ``tidemark.sources``    response parsing, quarantine, file ingestion, fetching
- ``tidemark.operators``  keyed merges, change application, reports, cleaning
- ``tidemark.sinks``      catalog-backed tables, change logs, file layout
- ``tidemark.streaming``  change streams and micro-batch drains
- ``tidemark.plans``      the landing, bronze, silver and gold jobs
"""

__version__ = "0.1.0"
