"""brightlake: a Spark-native retail lakehouse library.

Bronze/Silver/Gold refinement of retail sales into a star schema with exact
decimal amounts, change-data-capture (SCD type 1 and 2) from change feeds and
change envelopes, incremental file ingestion, data-quality quarantine, run
audit and recovery, row filters and column masks, access reviews, lineage
queries and table-layout jobs.  Every job is a PySpark DataFrame or
Structured Streaming plan; nothing runs row by row on the driver.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
