"""Resolution of "not modified" crawl records to the response they repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 200
#: Headers that a "304 Not Modified" answer may renew in a stored response.
RENEWABLE = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Lower-case host without ``www.``, no scheme, default port, fragment, tracking parameters or final slash."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    url = F.regexp_replace(url, r"(?<=[?&])(utm_[^&=]*|gclid|fbclid|ref)=[^&]*(&|$)", "")
    url = F.regexp_replace(F.regexp_replace(url, r"[?&]+$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), r":(80|443)$", ""), r"^www\.", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(url, r"^[^/?]*(.*)$", 1), r"/+(?=$|\?)", ""))


def _validated() -> Column:
    """Whether a revisit's validators fit the response: digests if both have one, else ETags, else dates."""
    header = lambda side, name: F.element_at(f"{side}_headers", name)
    plain = lambda etag: F.regexp_replace(etag, r"^W/", "")
    return F.coalesce(
        F.col("own_digest") == F.col("their_digest"),
        plain(header("own", "etag")) == plain(header("their", "etag")),
        header("own", "last-modified") == header("their", "last-modified"),
        F.lit(False),
    )


def latest_responses(records: DataFrame) -> DataFrame:
    """(record_id, response_id) for every revisit; the response is null if the URL has no earlier one.

    An as-of join that never sorts all records of a URL in one task. Time is cut into slices with about
    equally many records. A window over URL and slice finds the latest response within the slice. For the
    rest, each URL and slice is summed up to its last response, and a window over these few rows carries it on.
    """
    slim = records.where("kind IN ('response', 'revisit')").select(
        "record_id", canonical_url(F.col("url")).alias("page"), (F.col("kind") == "response").alias("full"),
        F.unix_micros("crawled_at").alias("at"),
    )
    bounds = sorted(set(slim.approxQuantile("at", [i / SLICES for i in range(1, SLICES)], 0.2 / SLICES)))
    cuts = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    slim = slim.withColumn("slice", F.size(F.filter(cuts, lambda b: b < F.col("at"))))
    found = F.when(F.col("full"), F.struct("at", "record_id"))
    # At equal times revisits come first, so that only earlier responses count.
    so_far = Window.partitionBy("page", "slice").orderBy("at", "full", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    near = slim.withColumn("near", F.last(found, ignorenulls=True).over(so_far)).where("NOT full")
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        slim.groupBy("page", "slice").agg(F.max(found).alias("last"))
        .select("page", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    )
    joined = near.join(carried, ["page", "slice"], "left")
    return joined.select("record_id", F.coalesce("near.record_id", "carried.record_id").alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit record to the latest earlier full response of its URL and complete it.

    ``records`` has record_id, url, crawled_at (timestamp), kind (``response`` or ``revisit``), headers (map
    with lower-case names), digest and body. Returns a row per revisit: record_id, url, crawled_at,
    ``response_id``, ``status``, and the merged ``headers`` and ``body``. The status is ``resolved``,
    ``mismatch`` (the response's validators differ, or there are none to compare) or ``missing`` (no earlier
    response). Only resolved revisits get headers and a body: the response's, with those headers renewed that a
    "not modified" answer may change.

    Of responses at the same time the one with the largest id counts; one at the revisit's own time is not
    earlier. A revisit without URL or time is ``missing``, and a response without them is never used. Repeated
    records give repeated rows. Other columns are ignored. An empty table gives an empty result.
    """
    usable = records.where("url IS NOT NULL AND crawled_at IS NOT NULL AND record_id IS NOT NULL")
    matches = latest_responses(usable).where("response_id IS NOT NULL").groupBy("record_id").agg(F.max("response_id").alias("response_id"))
    no_headers = F.create_map().cast("map<string,string>")
    own = records.where("kind = 'revisit'").select(
        "record_id", "url", "crawled_at", F.coalesce("headers", no_headers).alias("own_headers"), F.col("digest").alias("own_digest")
    )
    their = records.where("kind = 'response' AND record_id IS NOT NULL").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("response_id"), F.coalesce("headers", no_headers).alias("their_headers"),
        F.col("digest").alias("their_digest"), "body",
    )
    joined = own.join(matches, "record_id", "left").join(their, "response_id", "left")
    status = F.when(F.col("response_id").isNull(), "missing").when(_validated(), "resolved").otherwise("mismatch")
    renewed = F.map_filter("own_headers", lambda name, _: name.isin(*RENEWABLE))
    kept = F.map_filter("their_headers", lambda name, _: ~F.array_contains(F.map_keys("renewed"), name))
    joined = joined.withColumns({"status": status, "renewed": renewed})
    resolved = F.col("status") == "resolved"
    return joined.select(
        "record_id", "url", "crawled_at", "response_id", "status",
        F.when(resolved, F.map_concat(kept, "renewed")).alias("headers"), F.when(resolved, F.col("body")).alias("body"),
    )


def revisit_report(records: DataFrame) -> DataFrame:
    """Per revisit: the response it repeats, its status, merged headers, and size and digest of the body."""
    return resolve_revisits(records).select(
        "record_id", "url", "response_id", "status", "headers",
        F.char_length("body").cast("long").alias("body_chars"), F.sha2("body", 256).alias("body_sha256"),
    )
