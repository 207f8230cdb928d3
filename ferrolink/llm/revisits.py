"""Resolution of web-archive revisits that only say "not modified".

When a crawler asks for a page again and the server answers that nothing changed,
the archive keeps a revisit record without the page. Its content is that of the
latest earlier full response for the same address, as long as the validators
(entity tag or modification date) of both agree.

The search is an as-of join. A page that is fetched very often may hold a large
part of all records, so responses are first reduced to one per address and second,
then carried forward within each hour and from hour to hour. No window ever holds
more than the seconds of an hour or the hours of the crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ferrolink.session import materialize

#: Header fields of the stored response that a "not modified" answer may not replace:
#: they describe the stored content or the connection.
NOT_MERGED = (
    "content-encoding", "content-length", "content-range", "content-type", "connection", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^@/?#]*@)?([^:/?#]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """One form for addresses that name the same page.

    Scheme, user, ``www.``, default ports, fragment and a closing slash go; the
    host is lower-cased and query parameters are sorted. Text that is no absolute
    URL only loses white space around it.
    """
    trimmed = F.trim(url)
    host = F.regexp_replace(F.lower(F.regexp_extract(trimmed, ADDRESS, 1)), r"^www\.", "")
    port = F.regexp_extract(trimmed, ADDRESS, 2)
    query = F.regexp_extract(trimmed, ADDRESS, 4)
    parts = F.concat(
        host,
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.regexp_replace(F.regexp_extract(trimmed, ADDRESS, 3), "/+$", ""),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))),
    )
    return F.when(trimmed.rlike(ADDRESS), parts).otherwise(trimmed)


def header_fields(block: Column) -> Column:
    """Name (lower case) and value of each field of an HTTP header block, in order."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), "\r?\n"), lambda line: line.rlike("^[^\\s:]+:"))
    return F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value"),
        ),
    )


def _field(fields: str, name: str) -> Column:
    return F.get(F.filter(F.col(fields), lambda f: f["name"] == name), 0)["value"]


def _latest_before(full: DataFrame, asked: DataFrame) -> DataFrame:
    """Per address and second of ``asked`` the latest full response of an earlier second."""
    moments = full.unionByName(asked.withColumn("id", F.lit(None).cast("string"))).groupBy("url", "second").agg(F.max("id").alias("id"))
    moments = moments.withColumn("hour", F.date_trunc("hour", "second"))
    found = F.when(F.col("id").isNotNull(), F.struct("second", "id"))
    moments = materialize(moments.withColumn("full", found), "revisit_moments")
    hours = moments.groupBy("url", "hour").agg(F.max("full").alias("last"))
    earlier_hours = W.partitionBy("url").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    hours = hours.withColumn("carried", F.max("last").over(earlier_hours)).drop("last")
    in_hour = W.partitionBy("url", "hour").orderBy("second").rowsBetween(W.unboundedPreceding, -1)
    latest = moments.withColumn("near", F.max("full").over(in_hour)).join(hours, ["url", "hour"])
    return latest.select("url", "second", F.coalesce("near", "carried")["id"].alias("response_id")).dropna()


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records`` with the content it stands for.

    ``records`` has ``record_id``, ``record_type`` (``response`` or ``revisit``),
    ``target_uri``, ``record_date``, ``http_status``, ``http_headers`` (the header
    block as text) and ``payload``. Full responses have status 200.

    Returns ``record_id``, ``url`` (canonical), ``record_date``, ``outcome``,
    ``response_id``, ``headers`` and ``payload``. ``outcome`` is ``resolved``,
    ``no_response`` if nothing earlier is archived, or ``changed`` if the
    validators of both differ; then there are no headers or payload. Entity tags
    decide where both records have one (weak and strong tags compare alike),
    modification dates otherwise; without a common validator the response counts.
    Headers are the response's, with those fields replaced that a "not modified"
    answer may update.

    Of several responses in one second the largest record id counts. Revisits
    without address or date find no response. Repeated revisits stay repeated,
    repeated responses count once; other columns are left out.
    """
    known = records.select(
        F.col("record_id").cast("string").alias("id"),
        "record_type",
        canonical_url(F.col("target_uri")).alias("url"),
        "record_date",
        F.date_trunc("second", "record_date").alias("second"),
        "http_status",
        header_fields(F.col("http_headers")).alias("fields"),
        "payload",
    )
    full = known.filter("record_type = 'response' AND http_status = 200 AND id IS NOT NULL")
    revisits = known.filter("record_type = 'revisit'").drop("payload", "record_type", "http_status")
    latest = materialize(
        _latest_before(full.select("url", "second", "id").dropna(), revisits.select("url", "second").dropna()), "revisit_responses"
    )
    used = full.select(F.col("id").alias("response_id"), F.col("fields").alias("stored"), "payload").dropDuplicates(["response_id"])
    needed = materialize(used.join(latest.select("response_id").distinct(), "response_id", "left_semi"), "revisit_contents")
    joined = revisits.join(latest, ["url", "second"], "left").join(needed, "response_id", "left")

    def differs(name: str) -> Column:
        plain = [F.regexp_replace(_field(side, name), "^W/", "") for side in ("fields", "stored")]
        return plain[0] != plain[1]

    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "no_response").when(changed, "changed").otherwise("resolved")
    new = F.filter("fields", lambda f: ~f["name"].isin(*NOT_MERGED))
    merged = F.concat(F.filter("stored", lambda f: ~F.array_contains(F.transform(new, lambda n: n["name"]), f["name"])), new)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        F.col("id").alias("record_id"),
        "url",
        "record_date",
        "outcome",
        "response_id",
        F.when(resolved, merged).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"),
    )
