"""Per-minute metric states, their merge and finalization, and the KPI views.

Forms of the same totals:

* exact totals, grouped straight from events with ``count(DISTINCT ...)``;
* mergeable states: additive sums plus the distinct user and order ids as rows,
  written once per batch and merged on read.

Sketched states hold Theta sketches in place of the ids, for estimates: exact up
to ``2**lg_nom_entries`` distinct ids per group.

All are partial-aggregated before the shuffle, so one hot user, channel or
minute costs one row per map task rather than one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, is_refund, safe_ratio
from tallyflow.schemas import STATE_KEY

# Kinds of rows in a stored state.
TOTALS, USER, ORDER = "totals", "user", "order"

LG_NOM_ENTRIES = 16

# Sub-groups per state key in the first of the two aggregations that build sketches.
STATE_SALTS = 8

# Sketches skip empty strings; a constant prefix keeps '' a countable id.
SKETCH_ID_PREFIX = "id:"


def minute(ts: str | Column = "event_time") -> Column:
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)


def state_key_columns(events: DataFrame) -> list[Column]:
    """The state key of an accepted event: minute, topic, event type and channel."""
    return [
        minute().alias("time_window"),
        F.col("topic").alias("event_source"),
        F.col("event_type"),
        F.col("dimension_channel"),
    ]


def _total_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_events_count"),
        cents(F.sum("gmv")).alias("total_gmv_sum"),
        cents(F.sum("refund_amount")).alias("total_refund_sum"),
        F.count_if(is_refund(F.col("event_type"))).alias("total_refunded_order_count"),
    ]


def exact_totals(events: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Event count, rounded GMV and refund sums, refund count, and exact distinct users and orders per key."""
    return events.groupBy(*keys).agg(
        *_total_aggs(),
        F.count_distinct("user_id").alias("unique_users_count"),
        F.count_distinct("order_id").alias("unique_orders_count"),
    )


def state_totals(events: DataFrame) -> DataFrame:
    """Finalized per-minute states with exact distinct counts, one row per state key."""
    return exact_totals(events, state_key_columns(events))


def with_rates(kpis: DataFrame) -> DataFrame:
    """Adds refund sum / GMV sum (0 without GMV) and refund count / event count."""
    return kpis.withColumn(
        "gmv_refund_rate_ratio", safe_ratio(F.col("total_refund_sum"), F.col("total_gmv_sum"))
    ).withColumn(
        "order_refund_rate_ratio", safe_ratio(F.col("total_refunded_order_count"), F.col("total_events_count"))
    )


KPI_VIEW_ORDER = [
    "total_events_count",
    "total_gmv_sum",
    "total_refund_sum",
    "total_refunded_order_count",
    "unique_orders_count",
    "unique_users_count",
    "gmv_refund_rate_ratio",
    "order_refund_rate_ratio",
]


def channel_view(finalized: DataFrame) -> DataFrame:
    """The KPI view: finalized states regrouped by minute and channel.

    Counts and money add up; the distinct counts are the largest over the
    minute's (topic, event type) subgroups, a lower bound on the true count.
    """
    out = finalized.groupBy("time_window", "dimension_channel").agg(
        F.sum("total_events_count").alias("total_events_count"),
        cents(F.sum("total_gmv_sum")).alias("total_gmv_sum"),
        cents(F.sum("total_refund_sum")).alias("total_refund_sum"),
        F.sum("total_refunded_order_count").alias("total_refunded_order_count"),
        F.max("unique_orders_count").alias("unique_orders_count"),
        F.max("unique_users_count").alias("unique_users_count"),
    )
    return with_rates(out).select("time_window", "dimension_channel", *KPI_VIEW_ORDER)


def distinct_kpis(events: DataFrame, window: Column, window_name: str) -> DataFrame:
    """KPIs per (window, channel) with true distinct users and orders over the whole window."""
    out = exact_totals(events, [window.alias(window_name), F.col("dimension_channel")])
    return with_rates(out).select(window_name, "dimension_channel", *KPI_VIEW_ORDER)


def rollup_with(events: DataFrame, dimensions: dict[str, Column] | None = None,
                measures: dict[str, Column] | None = None) -> DataFrame:
    """Per-minute totals by the state key plus extra dimensions, with extra summed measures.

    ``dimensions`` and ``measures`` map output names to columns computed from
    the events (for example from their ``body``); measures are summed and
    rounded to cents like GMV. Summing the result over the extra dimensions
    gives the state totals' counts and sums.
    """
    dimensions, measures = dimensions or {}, measures or {}
    keys = state_key_columns(events) + [c.alias(n) for n, c in dimensions.items()]
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_events_count"),
        cents(F.sum("gmv")).alias("total_gmv_sum"),
        *[cents(F.sum(c)).alias(n) for n, c in measures.items()],
    )


def sketch_id(col: str) -> Column:
    return F.concat(F.lit(SKETCH_ID_PREFIX), F.col(col))


def _add_up(*more: Column) -> list[Column]:
    """The additive parts of a state, with further aggregates after them."""
    sums = ["total_events_state", "total_gmv_state", "refund_sum_state", "refunded_order_count_state"]
    return [F.sum(c).alias(c) for c in sums] + list(more)


def _part(kind: str, id_: Column, *sums: Column) -> Column:
    """One row of a state; rows of ids have no sums."""
    events, gmv, refund, refunds = sums or [F.lit(None)] * 4
    return F.struct(
        F.lit(kind).alias("kind"),
        id_.cast("string").alias("id"),
        events.cast("long").alias("total_events_state"),
        gmv.cast("double").alias("total_gmv_state"),
        refund.cast("double").alias("refund_sum_state"),
        refunds.cast("long").alias("refunded_order_count_state"),
    )


def build_states(events: DataFrame, batch: Column | None = None) -> DataFrame:
    """Mergeable states per state key (and per batch when ``batch`` is given), exact at any size.

    A key has one row of kind ``totals`` with its sums, and one row for each distinct user and order id. The rows
    of a hot key are spread by id, and repeated ids are dropped before the shuffle.
    """
    keys = state_key_columns(events)
    if batch is not None:
        keys = [batch.alias("batch_id"), *keys]
    refunds = F.when(is_refund(F.col("event_type")), 1).otherwise(0)
    parts = F.array(
        _part(TOTALS, F.lit(None), F.lit(1), F.col("gmv"), F.col("refund_amount"), refunds),
        _part(USER, F.col("user_id")),
        _part(ORDER, F.col("order_id")),
    )
    names = (["batch_id"] if batch is not None else []) + STATE_KEY
    return merge_states(events.select(*keys, F.inline(parts)), names)


def merge_states(states: DataFrame, keys: Sequence[str] = STATE_KEY) -> DataFrame:
    """Merges partial states to one still-mergeable row of totals per key, and one row per distinct id."""
    return states.groupBy(*keys, "kind", "id").agg(*_add_up())


def finalize_states(states: DataFrame, keys: Sequence[str] = STATE_KEY) -> DataFrame:
    """Totals and exact distinct counts per key, in the column layout of exact totals."""
    counts = [
        F.count_if((F.col("kind") == kind) & F.col("id").isNotNull()).alias(f"{kind}s") for kind in (USER, ORDER)
    ]
    merged = merge_states(states, keys).groupBy(*keys).agg(*_add_up(*counts))
    return _finished(merged, keys, F.col(f"{USER}s"), F.col(f"{ORDER}s"))


def window_kpis(states: DataFrame, window: Column, window_name: str) -> DataFrame:
    """KPIs per (longer window, channel) from per-minute states, with true distinct users and orders over the window."""
    keys = [window_name, "dimension_channel"]
    return with_rates(finalize_states(states.withColumn(window_name, window), keys)).select(*keys, *KPI_VIEW_ORDER)


def _finished(merged: DataFrame, keys: Sequence[str], users: Column, orders: Column) -> DataFrame:
    return merged.select(
        *keys,
        F.col("total_events_state").alias("total_events_count"),
        cents(F.col("total_gmv_state")).alias("total_gmv_sum"),
        cents(F.col("refund_sum_state")).alias("total_refund_sum"),
        F.col("refunded_order_count_state").alias("total_refunded_order_count"),
        users.alias("unique_users_count"),
        orders.alias("unique_orders_count"),
    )


def build_sketches(events: DataFrame, batch: Column | None = None, lg_nom_entries: int = LG_NOM_ENTRIES,
                   salts: int = STATE_SALTS) -> DataFrame:
    """States of bounded size per state key: sums, and Theta sketches in place of the distinct ids.

    Built in two aggregations: first per key and salt (a hash of the event),
    then the salted partial states of a key are merged. The final sketch
    union of a hot key thus runs in ``salts`` tasks instead of one, while
    every partial state stays bounded in size.
    """
    keys = state_key_columns(events)
    if batch is not None:
        keys = [batch.alias("batch_id"), *keys]
    salt = F.pmod(F.xxhash64("user_id", "order_id", "event_time", "event_type"), F.lit(salts))
    partial = events.groupBy(*keys, salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("total_events_state"),
        F.sum("gmv").alias("total_gmv_state"),
        F.theta_sketch_agg(sketch_id("user_id"), lg_nom_entries).alias("unique_users_state"),
        F.theta_sketch_agg(sketch_id("order_id"), lg_nom_entries).alias("unique_orders_state"),
        F.sum("refund_amount").alias("refund_sum_state"),
        F.count_if(is_refund(F.col("event_type"))).alias("refunded_order_count_state"),
    )
    names = (["batch_id"] if batch is not None else []) + STATE_KEY
    return merge_sketches(partial, names, lg_nom_entries)


def merge_sketches(states: DataFrame, keys: Sequence[str] = STATE_KEY, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Merges sketched states to one still-mergeable row per key."""
    return states.groupBy(*keys).agg(*_add_up(
        F.theta_union_agg("unique_users_state", lg_nom_entries).alias("unique_users_state"),
        F.theta_union_agg("unique_orders_state", lg_nom_entries).alias("unique_orders_state"),
    ))


def finalize_sketches(states: DataFrame, keys: Sequence[str] = STATE_KEY, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Totals and estimated distinct counts per key, in the column layout of exact totals."""
    merged = merge_sketches(states, keys, lg_nom_entries)
    estimates = [F.theta_sketch_estimate(c) for c in ("unique_users_state", "unique_orders_state")]
    return _finished(merged, keys, *estimates)


def estimated_distinct(states: DataFrame, window: Column, window_name: str, sketch: str, out: str,
                       by_channel: bool, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Sketch-union estimate of distinct ids per window (and channel), merged from per-minute states."""
    keys = [window.alias(window_name)] + ([F.col("dimension_channel")] if by_channel else [])
    return states.groupBy(*keys).agg(
        F.theta_sketch_estimate(F.theta_union_agg(sketch, lg_nom_entries)).alias(out)
    )


def distinct_per_window(events: DataFrame, window: Column, window_name: str, id_col: str, out: str) -> DataFrame:
    """Exact distinct ids per window over all topics, types and channels."""
    return events.groupBy(window.alias(window_name)).agg(F.count_distinct(id_col).alias(out))
