"""Anomaly flags and short-term forecasts over the per-minute KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores above this many robust standard deviations from the channel's median are flagged.
ANOMALY_THRESHOLD = 3.5
# Scales from median and from mean absolute deviation to standard deviation under a normal distribution.
MAD_TO_SIGMA = 1.4826
MEAN_AD_TO_SIGMA = 1.2533
MEASURES = {"events": "total_events_count", "gmv": "total_gmv_sum", "refund_rate": "gmv_refund_rate_ratio"}


def _noise_floor(measure: str) -> Column:
    """The least spread a measure is given: counts vary at least like a Poisson count, GMV like its own size."""
    if measure == "events":
        return F.sqrt(F.greatest(F.col("events_median"), F.lit(1.0)))
    if measure == "gmv":
        return F.abs(F.col("gmv_median"))
    return F.lit(0.0)


def anomaly_flags(kpis: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Minutes and channels whose events, GMV or refund rate lie far from the channel's usual values.

    "Usual" is learned per channel as the median and the median absolute
    deviation of each measure (approximate percentiles, merged from partial
    aggregates, so a busy channel costs no more than a quiet one). A row is
    flagged when a robust z-score exceeds ``threshold``; event counts are
    given at least Poisson spread and GMV at least its median, so a quiet
    channel's ordinary two-event minute is not an anomaly.
    """
    med = kpis.groupBy("dimension_channel").agg(
        *[F.percentile_approx(c, 0.5, 10000).alias(f"{k}_median") for k, c in MEASURES.items()]
    )
    dev = kpis.join(med, "dimension_channel").select(
        "*", *[F.abs(F.col(c) - F.col(f"{k}_median")).alias(f"{k}_dev") for k, c in MEASURES.items()]
    )
    spread = dev.groupBy("dimension_channel").agg(
        *[F.percentile_approx(f"{k}_dev", 0.5, 10000).alias(f"{k}_mad") for k in MEASURES],
        *[F.avg(f"{k}_dev").alias(f"{k}_meanad") for k in MEASURES],
    )
    scored = dev.join(spread, "dimension_channel")
    # A measure that is usually constant (median deviation 0) is scaled by its mean deviation instead,
    # and no measure is scaled below its noise floor.
    sigma = {
        k: F.greatest(
            F.when(F.col(f"{k}_mad") > 0, F.lit(MAD_TO_SIGMA) * F.col(f"{k}_mad")).otherwise(
                F.lit(MEAN_AD_TO_SIGMA) * F.col(f"{k}_meanad")
            ),
            _noise_floor(k),
        )
        for k in MEASURES
    }
    scores = [
        F.when(sigma[k] > 0, F.col(f"{k}_dev") / sigma[k]).otherwise(F.lit(0.0)).alias(f"{k}_score")
        for k in MEASURES
    ]
    out = scored.select("time_window", "dimension_channel", *MEASURES.values(), *scores)
    flags = F.array_compact(F.array(*[F.when(F.col(f"{k}_score") > threshold, F.lit(k)) for k in MEASURES]))
    return out.withColumn("flags", flags).where(F.size("flags") > 0)


def hourly_series(events: DataFrame) -> DataFrame:
    return events.groupBy(F.date_trunc("hour", "event_time").alias("hour_window"), "dimension_channel").agg(
        F.count(F.lit(1)).alias("events"), F.sum("gmv").alias("gmv")
    )


def seasonal_forecast(series: DataFrame, horizon_hours: int = 6, history_days: int = 7) -> DataFrame:
    """Events and GMV per channel for the next ``horizon_hours`` after the newest hour of all channels.

    The forecast of an hour is the mean of the same hour of day over the
    ``history_days`` days before it (hours without events count as 0, so a
    channel that has fallen silent fades out). All work is grouped by channel and hour of
    day over hourly totals, whose size depends on the time span, not the event volume.
    """
    last = series.groupBy("dimension_channel").agg(F.max("hour_window").alias("last_hour"))
    last = last.withColumn("last_hour", F.max("last_hour").over(Window.partitionBy(F.lit(1))))  # one row for each channel
    recent = series.join(last, "dimension_channel").where(
        F.col("hour_window") > F.col("last_hour") - F.expr(f"INTERVAL {history_days} DAYS")
    )
    profile = recent.groupBy("dimension_channel", F.hour("hour_window").alias("hour_of_day")).agg(
        (F.sum("events") / F.lit(history_days)).alias("forecast_events"),
        (F.sum("gmv") / F.lit(history_days)).alias("forecast_gmv"),
    )
    ahead = last.select(
        "dimension_channel",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"),
        "last_hour",
    ).withColumn("hour_window", F.col("last_hour") + F.make_interval(hours=F.col("step")))
    return (
        ahead.join(profile, (ahead["dimension_channel"] == profile["dimension_channel"])
                   & (F.hour(ahead["hour_window"]) == profile["hour_of_day"]), "left")
        .select(
            ahead["dimension_channel"],
            "hour_window",
            "step",
            F.coalesce("forecast_events", F.lit(0.0)).alias("forecast_events"),
            F.round(F.coalesce("forecast_gmv", F.lit(0.0)), 2).alias("forecast_gmv"),
        )
    )
