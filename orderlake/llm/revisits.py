"""Resolving not-modified revisits of web captures to the response that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may renew in the stored response.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that only track where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Drops the scheme, a leading www., default ports, the fragment, tracking parameters and a
    closing slash, and lower-cases the host.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), rf"(?<=[?&]){TRACKING}=[^&]*&?", "")
    return F.concat(host, F.regexp_replace(path, r"/?[?&]?$", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: the response that it stands for, if any.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``),
    ``headers`` (lower-case names to values) and ``body``. A revisit belongs to the latest
    response of the same canonical URL that came before it, or at the same time with a
    smaller id. Where both state an ETag, these must agree (a weak one equals its strong form);
    otherwise, where both state Last-Modified, these must.

    Returns ``record_id``, ``url``, ``captured_at``, ``response_id``, ``outcome`` (``resolved``,
    ``changed`` if a validator disagrees, ``no_response``), ``headers`` (the response's, renewed
    by those that the revisit may renew) and ``body``; the last two are null unless resolved.
    Null URLs and times have no response.

    A page captured very often doesn't meet in one task: the last response of each hour is
    carried forward from hour to hour, and rows are only sorted within their hour.
    """
    hour = F.date_trunc("hour", "captured_at")
    rows = captures.filter(F.col("url").isNotNull() & F.col("captured_at").isNotNull()).select(
        "record_id", "captured_at", "kind", canonical_url(F.col("url")).alias("page"), hour.alias("hour"))
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id"))
    by_hour = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("page", "hour").agg(F.max(response).alias("last")).select(
        "page", "hour", F.last("last", ignorenulls=True).over(by_hour).alias("carried"))
    within = Window.partitionBy("page", "hour").orderBy("captured_at", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    latest = rows.withColumn("own", F.last(response, ignorenulls=True).over(within)).filter("kind = 'revisit'")
    links = latest.join(hours, ["page", "hour"]).select(
        "record_id", F.coalesce(F.col("own"), F.col("carried"))["record_id"].alias("response_id"))

    stored = captures.filter("kind = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body")
    revisits = captures.filter("kind = 'revisit'").select("record_id", "url", "captured_at", "headers")
    both = revisits.join(links, "record_id", "left").join(stored, "response_id", "left")
    value = lambda side, name: F.regexp_replace(F.element_at(side, name), "^W/", "")
    agree = F.coalesce(value("headers", "etag") == value("stored", "etag"),
                       value("headers", "last-modified") == value("stored", "last-modified"), F.lit(True))
    outcome = F.when(F.col("response_id").isNull(), "no_response").when(agree, "resolved").otherwise("changed")
    none = F.create_map().cast("map<string,string>")
    new = F.map_filter(F.coalesce("headers", none), lambda k, v: k.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter(F.coalesce("stored", none), lambda k, v: ~F.array_contains(
        F.map_keys(new), k)), new)
    both = both.withColumn("outcome", outcome)
    if_resolved = lambda x: F.when(F.col("outcome") == "resolved", x)
    return both.select("record_id", "url", "captured_at", "response_id", "outcome",
                       if_resolved(merged).alias("headers"), if_resolved(F.col("body")).alias("body"))
