"""DuckDB SQL stating what several jobs return, over the input tables registered as views by name.

Used as an independent check of the Spark jobs: DuckDB's own JSON reader and
regular expressions decode the topic records, so a mismatch points at a rule
read two ways. Timestamps are naive UTC.
"""

from __future__ import annotations

# Both topic logs, every record, with its body decoded as a JSON object (or null).
DECODED_RECORDS = r"""
records AS (
    SELECT topic, "partition", "offset", timezone('UTC', publish_time) AS publish_time, value FROM order_topic_log
    UNION ALL
    SELECT topic, "partition", "offset", timezone('UTC', publish_time) AS publish_time, value FROM payment_topic_log
),
texts AS (SELECT *, try(decode(value)) AS body FROM records),
objects AS (
    SELECT *,
        CASE WHEN body IS NOT NULL AND json_valid(body)
             THEN CASE WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END END AS j
    FROM texts
),
fields AS (
    SELECT *,
        json_type(j, '$.event_time') AS et_type,
        j->>'$.event_time' AS et,
        json_type(j, '$.amount') AS amount_type,
        j->>'$.amount' AS amount_text,
        j->>'$.event_type' AS raw_type,
        j->>'$.source' AS source
    FROM objects
),
times AS (
    SELECT *,
        coalesce(
            regexp_extract(et, '^(\d{4})-(\d{2})-(\d{2})(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?$',
                ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']),
            NULL) AS ext,
        regexp_extract(et, '^(\d{4})(\d{2})(\d{2})T([01]\d|2[0-3])([0-5]\d)([0-5]\d)?(?:[.,](\d+))?(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?$',
                ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS cmp
    FROM fields
),
parts AS (
    SELECT *, CASE WHEN et_type = 'VARCHAR' AND ext.y <> '' THEN ext
                   WHEN et_type = 'VARCHAR' AND cmp.y <> '' THEN cmp END AS p
    FROM times
),
parsed AS (
    SELECT *,
        try(make_timestamp(p.y::BIGINT, p.mo::BIGINT, p.d::BIGINT,
                           coalesce(nullif(p.h, '')::BIGINT, 0), coalesce(nullif(p.mi, '')::BIGINT, 0),
                           coalesce(nullif(p.s, '')::DOUBLE, 0)
                           + coalesce(('0.' || substr(nullif(p.f, '') || '000000', 1, 6))::DOUBLE, 0)))
        - to_minutes(CASE WHEN p.z IS NULL OR p.z IN ('', 'Z') THEN 0
                          ELSE (CASE WHEN p.z[1] = '-' THEN -1 ELSE 1 END)
                               * (regexp_replace(p.z, '[^0-9]', '', 'g')[1:2]::BIGINT * 60
                                  + coalesce(nullif(regexp_replace(p.z, '[^0-9]', '', 'g')[3:4], '')::BIGINT, 0)) END)
          AS event_time_utc
    FROM parts
),
classified AS (
    SELECT *,
        CASE WHEN amount_type IS NULL THEN 0.0
             WHEN amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN amount_text::DOUBLE
             WHEN amount_type = 'VARCHAR' THEN try_cast(amount_text AS DOUBLE) END AS amount,
        (raw_type = 'order' AND source IN ('LowLoadTest', 'HighLoadTest')) AS earns,
        (raw_type = 'payment_refund') AS refunds
    FROM parsed
),
outcomes AS (
    SELECT *,
        CASE WHEN j IS NULL THEN 'malformed_json'
             WHEN et_type IS NULL OR et_type = 'NULL' OR (et_type = 'VARCHAR' AND et = '') THEN 'missing_event_time'
             WHEN event_time_utc IS NULL THEN 'bad_event_time'
             WHEN (coalesce(earns, false) OR coalesce(refunds, false)) AND amount IS NULL THEN 'bad_amount' END AS reason
    FROM classified
),
accepted AS (
    SELECT topic, "partition", "offset", publish_time,
        j->>'$.event_id' AS event_id,
        date_trunc('second', event_time_utc) AS event_time,
        coalesce(raw_type, 'None') AS event_type,
        CASE WHEN json_exists(j, '$.dimension_channel') THEN coalesce(j->>'$.dimension_channel', 'None') ELSE 'Unknown' END AS dimension_channel,
        CASE WHEN json_exists(j, '$.order_id') THEN coalesce(j->>'$.order_id', 'None') ELSE '' END AS order_id,
        CASE WHEN json_exists(j, '$.user_id') THEN coalesce(j->>'$.user_id', 'None') ELSE '' END AS user_id,
        amount,
        CASE WHEN coalesce(earns, false) THEN amount ELSE 0.0 END AS gmv,
        CASE WHEN coalesce(refunds, false) THEN amount ELSE 0.0 END AS refund_amount,
        body AS payload_json,
        source,
        j
    FROM outcomes WHERE reason IS NULL
),
state_totals AS (
    SELECT date_trunc('minute', event_time) AS time_window, topic AS event_source, event_type, dimension_channel,
        count(*)::BIGINT AS total_events_count,
        round(sum(gmv), 2) AS total_gmv_sum,
        round(sum(refund_amount), 2) AS total_refund_sum,
        count_if(event_type = 'payment_refund')::BIGINT AS total_refunded_order_count,
        count(DISTINCT user_id)::BIGINT AS unique_users_count,
        count(DISTINCT order_id)::BIGINT AS unique_orders_count
    FROM accepted GROUP BY ALL
),
kpi_sums AS (
    SELECT time_window, dimension_channel,
        sum(total_events_count)::BIGINT AS total_events_count,
        round(sum(total_gmv_sum), 2) AS total_gmv_sum,
        round(sum(total_refund_sum), 2) AS total_refund_sum,
        sum(total_refunded_order_count)::BIGINT AS total_refunded_order_count,
        max(unique_orders_count)::BIGINT AS unique_orders_count,
        max(unique_users_count)::BIGINT AS unique_users_count
    FROM state_totals GROUP BY ALL
),
kpis AS (
    SELECT *,
        CASE WHEN total_gmv_sum > 0 THEN total_refund_sum / total_gmv_sum ELSE 0.0 END AS gmv_refund_rate_ratio,
        CASE WHEN total_events_count > 0 THEN total_refunded_order_count / total_events_count ELSE 0.0 END AS order_refund_rate_ratio
    FROM kpi_sums
)
"""

ACCEPTED_EVENTS = """SELECT topic, "partition", "offset", event_id, event_time, event_type, dimension_channel, order_id,
    user_id, amount, gmv, refund_amount, payload_json FROM accepted"""

REJECT_REASONS = """SELECT topic, "partition", "offset", publish_time, reason FROM outcomes WHERE reason IS NOT NULL"""

STATE_KEY_TOTALS = "SELECT * FROM state_totals"

CHANNEL_MINUTE_KPIS = "SELECT * FROM kpis"

TRUE_DISTINCT_KPIS = """
SELECT {name}, dimension_channel, total_events_count, total_gmv_sum, total_refund_sum, total_refunded_order_count,
    unique_orders_count, unique_users_count,
    CASE WHEN total_gmv_sum > 0 THEN total_refund_sum / total_gmv_sum ELSE 0.0 END AS gmv_refund_rate_ratio,
    CASE WHEN total_events_count > 0 THEN total_refunded_order_count / total_events_count ELSE 0.0 END AS order_refund_rate_ratio
FROM (
    SELECT {window} AS {name}, dimension_channel,
        count(*)::BIGINT AS total_events_count,
        round(sum(gmv), 2) AS total_gmv_sum,
        round(sum(refund_amount), 2) AS total_refund_sum,
        count_if(event_type = 'payment_refund')::BIGINT AS total_refunded_order_count,
        count(DISTINCT order_id)::BIGINT AS unique_orders_count,
        count(DISTINCT user_id)::BIGINT AS unique_users_count
    FROM accepted GROUP BY ALL
)"""

UNIQUE_USERS_PER_MINUTE = """SELECT date_trunc('minute', event_time) AS minute_window,
    count(DISTINCT user_id)::BIGINT AS unique_users_count FROM accepted GROUP BY ALL"""

UNIQUE_ORDERS_PER_MINUTE = """SELECT date_trunc('minute', event_time) AS minute_window,
    count(DISTINCT order_id)::BIGINT AS unique_orders_count FROM accepted GROUP BY ALL"""

TOP_GMV_MINUTES = """SELECT row_number() OVER (ORDER BY total_gmv_sum DESC, time_window DESC, dimension_channel)::INTEGER AS rank,
    time_window, dimension_channel, total_gmv_sum, total_events_count
FROM kpis ORDER BY rank LIMIT 10"""

INGEST_PROGRESS = """SELECT coalesce(topic, 'ALL') AS topic, count(*)::BIGINT AS records_read,
    count_if(reason IS NULL)::BIGINT AS accepted, count_if(reason IS NOT NULL)::BIGINT AS rejected
FROM outcomes GROUP BY ROLLUP (topic)"""

PARTITION_OFFSET_PROGRESS = """SELECT topic, "partition", count(*)::BIGINT AS records, min("offset") AS min_offset,
    max("offset") AS max_offset, (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
    timezone('UTC', max(publish_time)) AS last_publish_time
FROM (SELECT * FROM order_topic_log UNION ALL SELECT * FROM payment_topic_log) GROUP BY ALL"""

RAW_EVENT_COUNT = "SELECT count(*)::BIGINT AS total_count FROM event_store"

RAW_EVENT_COUNT_DEDUPED = """SELECT ((SELECT count(*) FROM (SELECT DISTINCT event_id, event_time FROM event_store
    WHERE event_id IS NOT NULL)) + (SELECT count(*) FROM event_store WHERE event_id IS NULL))::BIGINT AS total_count"""

DUPLICATE_EVENT_VERSIONS = """SELECT event_id, timezone('UTC', event_time) AS event_time, count(*)::BIGINT AS row_count,
    count(DISTINCT ingest_time)::BIGINT AS version_count, timezone('UTC', min(ingest_time)) AS first_ingest,
    timezone('UTC', max(ingest_time)) AS last_ingest, count(DISTINCT payload_json)::BIGINT AS payload_variants
FROM event_store WHERE event_id IS NOT NULL GROUP BY event_id, event_time HAVING count(*) >= 2"""

MONTH_PARTITION_COUNTS = """SELECT (year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)))::INTEGER AS month,
    count(*)::BIGINT AS stored_rows,
    (count(DISTINCT (event_id, event_time)) FILTER (WHERE event_id IS NOT NULL) + count_if(event_id IS NULL))::BIGINT AS deduped_rows
FROM event_store GROUP BY 1"""

EVENT_ID_RESTAMPS = """SELECT event_id, count(DISTINCT event_time)::BIGINT AS time_count,
    timezone('UTC', min(event_time)) AS first_time, timezone('UTC', max(event_time)) AS last_time,
    (epoch(max(event_time)) - epoch(min(event_time)))::BIGINT AS spread_seconds
FROM event_store WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT event_time) >= 2"""


ORDER_AMOUNT_BY_SOURCE = """SELECT source, count(*)::BIGINT AS orders, round(sum(amount), 2) AS amount_sum,
    coalesce(source IN ('LowLoadTest', 'HighLoadTest'), false) AS earns_gmv, round(sum(gmv), 2) AS gmv_sum
FROM accepted WHERE event_type = 'order' GROUP BY source"""

PAYMENT_STATUS_COUNTS = """SELECT CAST(event_time AS DATE) AS day,
    coalesce(j->>'$.data.status', 'unknown') AS status,
    count(*)::BIGINT AS payments, count(DISTINCT user_id)::BIGINT AS users,
    avg(CASE WHEN json_type(j, '$.data.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN (j->>'$.data.duration_ms')::DOUBLE END) AS avg_duration_ms
FROM accepted WHERE event_type = 'payment' GROUP BY ALL"""

REJECT_REASONS_HOURLY = """SELECT * FROM (
    SELECT hour_window, topic, reason, rejected,
        rejected / sum(rejected) OVER (PARTITION BY hour_window, topic) AS share
    FROM (SELECT date_trunc('hour', publish_time) AS hour_window, topic, reason, count(*)::BIGINT AS rejected
          FROM outcomes GROUP BY ALL)
) WHERE reason IS NOT NULL"""

REDELIVERY_AUDIT = """SELECT topic, count(*)::BIGINT AS records, count(DISTINCT value)::BIGINT AS distinct_bodies,
    (count(*) - count(DISTINCT value))::BIGINT AS repeated_records,
    count_if(reason IS NULL)::BIGINT AS accepted,
    count(DISTINCT CASE WHEN reason IS NULL AND j->>'$.event_id' IS NOT NULL
                        THEN (j->>'$.event_id', date_trunc('second', event_time_utc)) END)::BIGINT AS distinct_event_keys,
    count_if(reason IS NULL AND j->>'$.event_id' IS NULL)::BIGINT AS null_id_events
FROM outcomes GROUP BY topic"""

LATE_ARRIVAL_PROFILE = """SELECT topic, band, count(*)::BIGINT AS events, count_if(other)::BIGINT AS other_month,
    max(delay) AS max_delay_s FROM (
    SELECT topic, (epoch_us(publish_time) - epoch_us(event_time)) / 1e6 AS delay,
        CASE WHEN delay < 0 THEN 'future' WHEN delay < 60 THEN 'under_1m' WHEN delay < 3600 THEN 'under_1h'
             WHEN delay < 86400 THEN 'under_1d' ELSE 'over_1d' END AS band,
        date_trunc('month', publish_time) <> date_trunc('month', event_time) AS other
    FROM accepted
) GROUP BY ALL"""

PARTITION_FREE_KPIS = """SELECT time_window, dimension_channel, total_events_count, total_gmv_sum, total_refund_sum,
    total_refunded_order_count, gmv_refund_rate_ratio, order_refund_rate_ratio FROM kpis"""

REFUND_HEAVY_MINUTES = """SELECT * FROM kpis
WHERE gmv_refund_rate_ratio > 1 OR (total_gmv_sum <= 0 AND total_refunded_order_count > 0)"""

CUSTOM_DIMENSION_ROLLUP = """SELECT date_trunc('minute', event_time) AS time_window, topic AS event_source, event_type,
    dimension_channel, coalesce(j->>'$.region', 'N/A') AS region, count(*)::BIGINT AS total_events_count,
    round(sum(gmv), 2) AS total_gmv_sum,
    round(sum(CASE WHEN json_type(j, '$.shipping_fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN (j->>'$.shipping_fee')::DOUBLE
                   WHEN json_type(j, '$.shipping_fee') = 'VARCHAR' THEN coalesce(try_cast(j->>'$.shipping_fee' AS DOUBLE), 0)
                   ELSE 0 END), 2) AS total_shipping_fee
FROM accepted GROUP BY ALL"""

REPLAY_INFLATION_AUDIT = """SELECT time_window, dimension_channel, total_events_count, distinct_events,
    (total_events_count - distinct_events)::BIGINT AS extra_events, gmv_deduped,
    round(total_gmv_sum - gmv_deduped, 2) AS extra_gmv
FROM (
    SELECT time_window, dimension_channel, sum(copies)::BIGINT AS total_events_count, count(*)::BIGINT AS distinct_events,
        round(sum(gmv_all), 2) AS total_gmv_sum, round(sum(gmv_first), 2) AS gmv_deduped
    FROM (
        SELECT date_trunc('minute', event_time) AS time_window, dimension_channel, count(*) AS copies,
            sum(gmv) AS gmv_all, arg_min(gmv, (topic, "partition", "offset")) AS gmv_first
        FROM accepted
        GROUP BY date_trunc('minute', event_time), dimension_channel, event_id, event_time,
                 CASE WHEN event_id IS NULL THEN (topic, "partition", "offset") END
    ) GROUP BY ALL
) WHERE total_events_count > distinct_events"""

UNION_TOPIC_LOGS = """SELECT topic, "partition", "offset", timezone('UTC', publish_time) AS publish_time, value
FROM order_topic_log UNION ALL
SELECT topic, "partition", "offset", timezone('UTC', publish_time) AS publish_time, value FROM payment_topic_log"""

# The event store deduplicated (newest ingest per key; null ids kept) and re-read from payload_json.
STORE_EVENTS = r"""
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, event_time ORDER BY ingest_time DESC) AS n
    FROM event_store WHERE event_id IS NOT NULL
),
deduped AS (
    SELECT * EXCLUDE (n) FROM ranked WHERE n = 1
    UNION ALL SELECT * FROM event_store WHERE event_id IS NULL
),
store_parsed AS (
    SELECT *, payload_json::JSON AS j FROM deduped
),
store_events AS (
    SELECT event_source, timezone('UTC', event_time) AS event_time, event_type, dimension_channel, order_id, user_id,
        coalesce(CASE WHEN json_type(j, '$.amount') IS NULL THEN 0.0
                      WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.amount')::DOUBLE
                      WHEN json_type(j, '$.amount') = 'VARCHAR' THEN try_cast(j->>'$.amount' AS DOUBLE) END, 0.0) AS amount,
        j->>'$.event_type' AS raw_type, j->>'$.source' AS source
    FROM store_parsed
)
"""

REBUILD_STATES_FROM_STORE = """SELECT date_trunc('minute', event_time) AS time_window, event_source, event_type,
    dimension_channel, count(*)::BIGINT AS total_events_count,
    round(sum(CASE WHEN raw_type = 'order' AND source IN ('LowLoadTest', 'HighLoadTest') THEN amount ELSE 0 END), 2) AS total_gmv_sum,
    round(sum(CASE WHEN raw_type = 'payment_refund' THEN amount ELSE 0 END), 2) AS total_refund_sum,
    count_if(event_type = 'payment_refund')::BIGINT AS total_refunded_order_count,
    count(DISTINCT user_id)::BIGINT AS unique_users_count, count(DISTINCT order_id)::BIGINT AS unique_orders_count
FROM store_events GROUP BY ALL"""


CHANNEL_KPIS_FOR_RANGE = """SELECT * FROM kpis
WHERE time_window >= TIMESTAMP '2025-10-31 22:00:00' AND time_window < TIMESTAMP '2025-11-01 02:00:00'"""

LATEST_UNIQUE_USERS = UNIQUE_USERS_PER_MINUTE + " ORDER BY minute_window DESC LIMIT 10"

REJECT_COUNTS = """SELECT topic, reason, count(*)::BIGINT AS rejected FROM outcomes
WHERE reason IS NOT NULL GROUP BY ALL"""

ACCEPTED_RECORD_FIELDS = """SELECT topic, "partition", "offset", event_id, event_time, event_type, dimension_channel,
    order_id, user_id FROM accepted"""

LATE_EVENT_REVISIONS = """SELECT * FROM (
    SELECT date_trunc('minute', event_time) AS time_window, dimension_channel, count(*)::BIGINT AS total_events_count,
        count_if(publish_time >= date_trunc('minute', event_time) + INTERVAL 120 SECOND)::BIGINT AS late_events,
        max(CASE WHEN publish_time >= date_trunc('minute', event_time) + INTERVAL 120 SECOND THEN publish_time END)
            AS latest_publish_time
    FROM accepted GROUP BY ALL
) WHERE late_events > 0"""

PARSE_EVENT_TIMES = """SELECT topic, "partition", "offset",
    CASE WHEN et_type IS NULL OR et_type = 'NULL' OR (et_type = 'VARCHAR' AND et = '') THEN NULL
         ELSE event_time_utc END AS event_time_utc,
    CASE WHEN et_type IS NULL OR et_type = 'NULL' OR (et_type = 'VARCHAR' AND et = '') THEN 'missing_event_time'
         WHEN event_time_utc IS NULL THEN 'bad_event_time' ELSE 'ok' END AS status
FROM outcomes WHERE j IS NOT NULL"""

# Known channels, and the characters trimmed before comparing a variant with them.
CHANNEL_VALUE_VARIANTS = r"""SELECT dimension_channel, count(*)::BIGINT AS events,
    CASE lower(regexp_replace(dimension_channel,
                 '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g'))
        WHEN 'web' THEN 'Web' WHEN 'mobile_app' THEN 'Mobile_App'
        WHEN 'retail_store' THEN 'Retail_Store' WHEN 'partner_api' THEN 'Partner_API' END AS close_to
FROM accepted WHERE dimension_channel NOT IN ('Web', 'Mobile_App', 'Retail_Store', 'Partner_API')
GROUP BY dimension_channel"""

BACKFILL_KPIS = """SELECT time_window, dimension_channel, total_events_count, total_gmv_sum, total_refund_sum,
    total_refunded_order_count, unique_orders_count, unique_users_count,
    CASE WHEN total_gmv_sum > 0 THEN total_refund_sum / total_gmv_sum ELSE 0.0 END AS gmv_refund_rate_ratio,
    CASE WHEN total_events_count > 0 THEN total_refunded_order_count / total_events_count ELSE 0.0 END AS order_refund_rate_ratio
FROM (
    SELECT time_window, dimension_channel, sum(total_events_count)::BIGINT AS total_events_count,
        round(sum(total_gmv_sum), 2) AS total_gmv_sum, round(sum(total_refund_sum), 2) AS total_refund_sum,
        sum(total_refunded_order_count)::BIGINT AS total_refunded_order_count,
        max(unique_orders_count)::BIGINT AS unique_orders_count, max(unique_users_count)::BIGINT AS unique_users_count
    FROM (""" + REBUILD_STATES_FROM_STORE + """)
    WHERE time_window >= TIMESTAMP '2025-10-20 00:00:00' AND time_window < TIMESTAMP '2025-10-22 00:00:00'
    GROUP BY ALL
)"""


DECODE_MESSAGE_BODIES = """SELECT topic, "partition", "offset", j IS NOT NULL AS decoded,
    j->>'$.event_id' AS event_id, j->>'$.event_time' AS event_time,
    CASE WHEN j IS NOT NULL THEN json_exists(j, '$.event_time') END AS has_event_time,
    j->>'$.event_type' AS event_type, j->>'$.dimension_channel' AS dimension_channel, j->>'$.user_id' AS user_id,
    j->>'$.order_id' AS order_id, j->>'$.amount' AS amount, j->>'$.source' AS source
FROM objects"""


EVENT_VOLUME_FORECAST = """
SELECT a.dimension_channel, a.hour_window, a.step::INTEGER AS step, coalesce(p.fe, 0.0) AS forecast_events,
    round(coalesce(p.fg, 0.0), 2) AS forecast_gmv
FROM (
    SELECT dimension_channel, t.step, last_hour + t.step * INTERVAL 1 HOUR AS hour_window
    FROM (SELECT DISTINCT dimension_channel, (SELECT max(hour_window) FROM hourly) AS last_hour FROM hourly), range(1, 7) t(step)
) a
LEFT JOIN (
    SELECT s.dimension_channel, hour(s.hour_window) AS hod, sum(s.events) / 7.0 AS fe, sum(s.gmv) / 7.0 AS fg
    FROM hourly s
    WHERE s.hour_window > (SELECT max(hour_window) FROM hourly) - INTERVAL 7 DAY
    GROUP BY ALL
) p ON a.dimension_channel = p.dimension_channel AND hour(a.hour_window) = p.hod"""

HOURLY_SERIES = """hourly AS (SELECT date_trunc('hour', event_time) AS hour_window, dimension_channel, count(*) AS events,
    sum(gmv) AS gmv FROM accepted GROUP BY ALL)"""


def over_store(select: str) -> str:
    """A SELECT over the deduplicated store's events (``store_events``)."""
    return "WITH " + STORE_EVENTS.strip() + "\n" + select


def over_logs(select: str) -> str:
    """A SELECT over the decoded-records CTEs (``accepted``, ``outcomes``, ``state_totals``, ``kpis``)."""
    return "WITH " + DECODED_RECORDS.strip() + "\n" + select


def statements() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    return {
        "accepted_events": over_logs(ACCEPTED_EVENTS),
        "state_key_totals": over_logs(STATE_KEY_TOTALS),
        "channel_minute_kpis": over_logs(CHANNEL_MINUTE_KPIS),
        "channel_minute_kpis_true_distinct": over_logs(
            TRUE_DISTINCT_KPIS.format(window="date_trunc('minute', event_time)", name="time_window")),
        "hourly_channel_kpis": over_logs(
            TRUE_DISTINCT_KPIS.format(window="date_trunc('hour', event_time)", name="hour_window")),
        "daily_channel_kpis": over_logs(TRUE_DISTINCT_KPIS.format(window="CAST(event_time AS DATE)", name="day")),
        "unique_users_per_minute": over_logs(UNIQUE_USERS_PER_MINUTE),
        "unique_orders_per_minute": over_logs(UNIQUE_ORDERS_PER_MINUTE),
        "top_gmv_minutes": over_logs(TOP_GMV_MINUTES),
        "ingest_progress": over_logs(INGEST_PROGRESS),
        "partition_offset_progress": PARTITION_OFFSET_PROGRESS,
        "union_topic_logs": UNION_TOPIC_LOGS,
        "order_amount_by_source": over_logs(ORDER_AMOUNT_BY_SOURCE),
        "payment_status_counts": over_logs(PAYMENT_STATUS_COUNTS),
        "reject_reasons_hourly": over_logs(REJECT_REASONS_HOURLY),
        "redelivery_audit": over_logs(REDELIVERY_AUDIT),
        "late_arrival_profile": over_logs(LATE_ARRIVAL_PROFILE),
        "refund_heavy_minutes": over_logs(REFUND_HEAVY_MINUTES),
        "custom_dimension_rollup": over_logs(CUSTOM_DIMENSION_ROLLUP),
        "replay_inflation_audit": over_logs(REPLAY_INFLATION_AUDIT),
        "channel_minute_kpis_sketched": over_logs(CHANNEL_MINUTE_KPIS),
        "metric_state_compaction": over_logs(STATE_KEY_TOTALS),
        "stream_minute_kpis_update": over_logs(PARTITION_FREE_KPIS),
        "incremental_kpi_refresh": over_logs(CHANNEL_MINUTE_KPIS),
        "rebuild_states_from_store": over_store(REBUILD_STATES_FROM_STORE),
        "monthly_backfill_sweep": over_store(REBUILD_STATES_FROM_STORE),
        "backfill_minute_range": over_store(BACKFILL_KPIS),
        "channel_kpis_for_range": over_logs(CHANNEL_KPIS_FOR_RANGE),
        "latest_unique_users": over_logs(LATEST_UNIQUE_USERS),
        "stream_reject_monitor": over_logs(REJECT_COUNTS),
        "stream_resume_after_stop": over_logs(ACCEPTED_RECORD_FIELDS),
        "idempotent_batch_retry": over_logs(ACCEPTED_RECORD_FIELDS),
        "stream_late_event_revisions": over_logs(LATE_EVENT_REVISIONS),
        "parse_event_times": over_logs(PARSE_EVENT_TIMES),
        "decode_message_bodies": over_logs(DECODE_MESSAGE_BODIES),
        "event_volume_forecast": "WITH " + DECODED_RECORDS.strip() + ",\n" + HOURLY_SERIES + "\n" + EVENT_VOLUME_FORECAST,
        "channel_value_variants": over_logs(CHANNEL_VALUE_VARIANTS),
        "raw_event_count": RAW_EVENT_COUNT,
        "raw_event_count_deduped": RAW_EVENT_COUNT_DEDUPED,
        "duplicate_event_versions": DUPLICATE_EVENT_VERSIONS,
        "month_partition_counts": MONTH_PARTITION_COUNTS,
        "event_id_restamps": EVENT_ID_RESTAMPS,
    }
