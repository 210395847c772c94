"""tallyflow: order, payment and refund metrics on Spark.

Topic records are decoded and validated into clean events, stored in a
month-partitioned raw event table, and rolled up into mergeable per-minute
metric states. KPI queries read those states or the events directly, with
the same DataFrame functions in batch jobs and Structured Streaming.
"""

__all__ = ["session"]
