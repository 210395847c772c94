"""Sales channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four channels producers are meant to send, exactly as written.
KNOWN_CHANNELS = ("Web", "Mobile_App", "Retail_Store", "Partner_API")

# White space and zero-width characters trimmed before matching a known channel.
_EDGE = r"[\s\p{Z}\u200B\u200C\u200D\u2060\uFEFF]+"


def is_known(channel: Column) -> Column:
    return F.coalesce(channel.isin(*KNOWN_CHANNELS), F.lit(False))


def close_to_known(channel: Column) -> Column:
    """The known channel equal to ``channel`` after trimming and ignoring case, else null."""
    trimmed = F.lower(F.regexp_replace(channel, rf"^{_EDGE}|{_EDGE}$", ""))
    out = F.lit(None).cast("string")
    for known in reversed(KNOWN_CHANNELS):
        out = F.when(trimmed == known.lower(), F.lit(known)).otherwise(out)
    return out
