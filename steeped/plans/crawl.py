"""Crawled menu pages of other shops: what changed since the archived crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The digits of Spark's base 32, and the letters that Base32 uses for them.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: str) -> Column:
    """``sha1:`` and the Base32 form of a text's SHA-1 hash; ten hexadecimal digits make eight of Base32."""
    sha1 = F.sha1(F.col(payload).cast("binary"))
    parts = (F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), DIGITS, BASE32))


def latest_captures(pages: DataFrame) -> DataFrame:
    """Per url, the id and payload digest of its latest successful fetch; only digests are shuffled."""
    digested = pages.where(F.col("html").isNotNull()).select("url", "fetched_at", "capture_id", payload_digest("html").alias("digest"))
    last = F.max(F.struct("fetched_at", "capture_id", "digest")).alias("last")
    return digested.groupBy("url").agg(last).select("url", "last.capture_id", "last.digest")


def recrawl_delta(archived: DataFrame, recrawled: DataFrame) -> DataFrame:
    """Pages of the new crawl whose payload differs from the archived one, or that are not archived."""
    old = latest_captures(archived).select("url", F.col("digest").alias("archived_digest"))
    new = latest_captures(recrawled).withColumnRenamed("digest", "new_digest")
    changed = ~F.col("new_digest").eqNullSafe(F.col("archived_digest"))
    return new.join(old, "url", "left").where(changed).select("url", "capture_id", "archived_digest", "new_digest")
