"""Not-modified revisit records of web archives, completed from earlier responses.

A crawler that gets "304 Not Modified" stores a revisit record with the headers
alone. Its page is the latest full response captured earlier under the same
canonical URL, if the validators (entity tag, date of last modification) agree.
The completed record has that response's payload and headers, updated by those
that a 304 response may change.

Captures are joined as of their time in two steps: within a URL's day, and
across its days by the last response of each. A URL that holds much of an
archive is thus spread over its days, and only identifiers and validators take
part; headers and payloads are joined to the records found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Headers that a 304 response may update (RFC 9110, section 15.4.5, and RFC 9111, section 3.2).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
NOT_MODIFIED = "server-not-modified"
TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column) -> Column:
    """URLs of the same resource as one text.

    Without scheme, ``www.``, default port, user, fragment, tracking parameters
    and a closing slash; host in lower case, parameters sorted.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$|^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(plain, r"^[^/?]*", 0))
    host = F.regexp_replace(host, r"^[^@]*@|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")
    query = F.array_sort(F.filter(query, lambda q: (q != "") & ~q.rlike(TRACKING)))
    return F.concat(
        F.regexp_replace(host, r"^www\d*\.", ""), path,
        F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(F.lit("")),
    )


def header_map(block: Column) -> Column:
    """An HTTP header block as a map; names in lower case, repeated fields joined by commas."""
    fields = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    name = lambda x: F.lower(F.regexp_extract(x, r"^([^\s:]+):", 1))
    names = F.array_distinct(F.transform(fields, name))
    values = F.transform(
        names,
        lambda n: F.array_join(
            F.transform(F.filter(fields, lambda x: name(x) == n), lambda x: F.trim(F.regexp_extract(x, r"^[^:]*:(.*)$", 1))),
            ", ",
        ),
    )
    return F.map_from_arrays(names, values)


def earlier_responses(records: DataFrame) -> DataFrame:
    """For each revisit: the latest full response of its URL before it, as ``found``."""
    full = F.when(F.col("full"), F.struct("warc_date", "record_id", "etag", "modified"))
    rows = records.select("key", "warc_date", "record_id", "revisit", F.to_date("warc_date").alias("day"), full.alias("own"))
    order = [F.col("warc_date"), F.col("revisit"), F.col("record_id")]
    today = F.last("own", ignorenulls=True).over(
        Window.partitionBy("key", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    days = rows.groupBy("key", "day").agg(F.max("own").alias("own")).select(
        "key", "day",
        F.last("own", ignorenulls=True).over(
            Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("before"),
    )
    found = rows.withColumn("today", today).where("revisit").join(days.where("before is not null"), ["key", "day"], "left")
    return found.select("record_id", F.coalesce("today", "before").alias("found"))


def agree(own: Column, stored: Column) -> Column:
    """Whether two validators agree; weak entity tags equal strong ones, and a missing one says nothing."""
    plain = lambda x: F.regexp_replace(F.trim(x), "^W/", "")
    return F.coalesce(plain(own) == plain(stored), F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every full response and not-modified revisit, with headers and payload.

    ``records`` has ``record_id`` (unique), ``warc_type``, ``target_uri``,
    ``warc_date``, ``profile``, ``http_headers`` (the block with its status
    line) and ``payload``. Rows of other kinds are left out. ``state`` is
    ``response``, ``resolved``, ``changed`` (the validators disagree) or
    ``missing`` (no earlier response). Revisits in the last two states keep
    their own headers and have no payload. ``refers_to`` names the response used.

    A response captured at the very time of a revisit counts as earlier.
    Records without an id, URL or date can't be placed in time and are left out.
    """
    known = records.where("record_id is not null and target_uri is not null and warc_date is not null").select(
        "record_id", "target_uri", "warc_date", "payload",
        canonical_url(F.col("target_uri")).alias("key"),
        header_map(F.col("http_headers")).alias("headers"),
        ((F.col("warc_type") == "response") & F.col("http_headers").rlike(r"^HTTP/\S+ 200\b")).alias("full"),
        ((F.col("warc_type") == "revisit") & F.col("profile").contains(NOT_MODIFIED)).alias("revisit"),
    ).where("full or revisit").withColumns(
        {"etag": F.try_element_at("headers", F.lit("etag")), "modified": F.try_element_at("headers", F.lit("last-modified"))}
    )
    revisits = known.where("revisit").drop("payload").join(earlier_responses(known), "record_id")
    same = agree(F.col("etag"), F.col("found.etag")) & agree(F.col("modified"), F.col("found.modified"))
    placed = revisits.select(
        "record_id", "target_uri", "key", "warc_date", "headers",
        F.when(F.col("found").isNull(), "missing").when(same, "resolved").otherwise("changed").alias("state"),
        F.when(same, F.col("found.record_id")).alias("refers_to"),
    )
    responses = known.where("full").select(
        F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"), F.col("payload")
    )
    kept = F.map_filter("stored", lambda k, _: ~(k.isin(*PERMITTED) & F.map_contains_key("headers", k)))
    merged = F.map_concat(kept, F.map_filter("headers", lambda k, _: k.isin(*PERMITTED)))
    done = placed.join(responses, "refers_to", "left").withColumn(
        "headers", F.when(F.col("state") == "resolved", merged).otherwise(F.col("headers"))
    )
    columns = ["record_id", "target_uri", "key", "warc_date", "state", "refers_to", "headers", "payload"]
    own = known.where("full").withColumns({"state": F.lit("response"), "refers_to": F.col("record_id")})
    return own.select(*columns).unionByName(done.select(*columns)).withColumnRenamed("key", "canonical_url")


def capture_report(records: DataFrame) -> DataFrame:
    """What every capture of an archive stands for: its state, the response it refers to and its payload's digest."""
    return resolve_revisits(records).select(
        "record_id", "canonical_url", "warc_date", "state", "refers_to",
        F.size("headers").alias("n_headers"),
        F.try_element_at("headers", F.lit("date")).alias("date_header"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )
