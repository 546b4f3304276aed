"""Web-archive revisits resolved to the page they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Each revisit is joined to the latest earlier full response of the same
canonical URL.  The validators must agree, and the headers that a 304 may
update replace the stored ones.

The as-of join works in two levels, so a URL with very many captures is not
one task: a window inside each hour of a URL, and one summary row per hour
that carries the latest response into the next hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may bring up to date.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, ``www.``, default port, fragment, ``utm_`` parameters and a last
    slash go; the host is in lower case.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://(www\.)?|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.regexp_replace(bare, r"^[^/?]*", "")
    rest = F.regexp_replace(rest, r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.regexp_replace(rest, r"[?&/]+$", ""))


def _lower_keys(headers: Column) -> Column:
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(pairs["key"])
    # Of a repeated header the first one counts.
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(pairs, lambda e: e["key"] == n)[0]["value"]))


def _strong(etag: Column) -> Column:
    return F.regexp_replace(etag, "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit record with the response it stands for.

    ``captures`` has ``record_id`` (long), ``warc_type`` (``response`` or
    ``revisit``), ``target_uri``, ``warc_date`` (timestamp), ``status``,
    ``headers`` (map) and ``payload_digest``.  Full responses are those with
    status 200.  Returns ``record_id``, ``url`` (canonical), ``refers_to``,
    ``outcome``, ``headers`` (merged) and ``payload_digest``.

    ``outcome`` is ``resolved``, ``validator_mismatch``, ``no_validator`` (URL
    and time fit, nothing to compare) or ``no_earlier_response``; mismatches
    and missing responses keep their own headers and refer to nothing.  A
    response at the very time of the revisit is not earlier.  Of two responses
    at one time the larger ``record_id`` counts.  Records without URL or date
    have no earlier response.  A revisit that is stored twice gives two rows.
    """
    full = (F.col("warc_type") == "response") & (F.col("status") == 200)
    events = captures.where(full | (F.col("warc_type") == "revisit")).select(
        "record_id", canonical_url(F.col("target_uri")).alias("url"), "warc_date",
        F.date_trunc("hour", "warc_date").alias("hour"), F.coalesce(full, F.lit(False)).alias("full"),
        _lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"), "payload_digest")
    lost = events.where("not full and (url is null or warc_date is null)")
    events = events.where("url is not null and warc_date is not null").withColumn(
        "response", F.when(F.col("full"), F.struct("record_id", "headers", "payload_digest")))
    hours = events.groupBy("url", "hour").agg(
        F.max_by("response", F.when(F.col("full"), F.struct("warc_date", "record_id"))).alias("latest"))
    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("url", "hour", F.last("latest", ignorenulls=True).over(before).alias("response")) \
        .where("response is not null")
    # The carried response opens its hour; at equal times revisits come before responses.
    line = events.withColumn("place", F.when(F.col("full"), 2).otherwise(1)).unionByName(
        carried.withColumns({"warc_date": F.col("hour"), "place": F.lit(0)}), allowMissingColumns=True)
    inside = Window.partitionBy("url", "hour").orderBy("warc_date", "place", "record_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = line.withColumn("earlier", F.last("response", ignorenulls=True).over(inside)).where("place = 1")
    return _merged(joined.select("record_id", "url", "headers", "earlier").unionByName(
        lost.select("record_id", "url", "headers"), allowMissingColumns=True))


def _merged(joined: DataFrame) -> DataFrame:
    own, stored = F.col("headers"), F.col("earlier.headers")
    etag = _strong(own["etag"]) == _strong(stored["etag"])
    date = own["last-modified"] == stored["last-modified"]
    outcome = (F.when(F.col("earlier").isNull(), "no_earlier_response")
               .when(F.coalesce(etag, date).isNull(), "no_validator")
               .when(F.coalesce(etag, date), "resolved").otherwise("validator_mismatch"))
    fits = F.col("outcome").isin("resolved", "no_validator")
    fresh = F.map_filter(own, lambda name, _: name.isin(PERMITTED))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(fresh, name))
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", F.when(fits, F.col("earlier.record_id")).alias("refers_to"), "outcome",
        F.when(fits, F.map_concat(kept, fresh)).otherwise(own).alias("headers"),
        F.when(fits, F.col("earlier.payload_digest")).alias("payload_digest"))
