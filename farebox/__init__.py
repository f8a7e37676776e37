"""farebox: Spark-native batch and streaming lakehouse jobs for monthly taxi-trip files.

Raw monthly trip files move through bronze (raw rows plus lineage), silver (one
conformed, deduplicated, zone-enriched row per trip record) and gold (daily
metrics with a rolling average).  Every operator is a function from DataFrame to
DataFrame built from Spark's own expressions, so Catalyst prunes, pushes down and
plans the whole multi-month run as one job.
"""

__all__ = ["trips"]
