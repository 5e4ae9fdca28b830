"""Keep analytical tables up to date from full snapshots and change feeds, on Spark.

The package types raw export cells by their JSON Schema, merges change batches so the
latest row per key wins, works out the running academic term from a calendar, and keeps a
current copy and per-term archive of every replicated table, as batch jobs or streams.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
