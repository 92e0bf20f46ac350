"""Streaming jobs that incrementally update warehouse tables as files arrive.

No stream uses a watermark, so late data is never dropped. Running aggregates are kept in Spark's
state store, one row per key, and use map-side partial aggregation, so a skewed school key shuffles
only one row per task. The final tables do not depend on arrival order.
"""
