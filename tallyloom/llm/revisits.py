"""Resolve the "not modified" revisit records of a web archive to their original responses.

A crawler that receives ``304 Not Modified`` stores no payload (WARC 1.1, section 6.7). The content comes from the
latest earlier full response for the same URL, provided their validators match. Headers are merged following the HTTP
cache update rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    alias_columns,
    with_pushdown_barrier,
    first_failed_check,
    null_as_false,
)
from tallyloom.llm.documents import let
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import SLICE, sort_into_slices
from tallyloom.session import materialize

RESOLVED = "resolved"

# Hop-by-hop headers and headers that describe the stored payload bytes. A revisit must not overwrite them.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Query parameters that only track where a visitor came from.
TRACKING_PARAMETERS = r"(?i)^(?:utm_[^=]*|fbclid|gclid|msclkid)(?:=|$)"

_REVISITS_PER_SALT = 500
# Percent-encoded letters, digits and ``-._~``, which are equivalent to their decoded form (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE = "(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_URL_PATTERN = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+)://(?:[^/?#@]*+@)?([^/?#]*+)([^?#]*+)\??([^#]*+)"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit record, with its ``outcome`` and, if ``resolved``, the original page content.

    ``records`` has ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``http_status``,
    ``http_headers`` (an array of ``name`` and ``value``) and ``payload``, as returned by ``warc_files.read_warc``.
    Other columns are ignored. A full response has status 200 and a non-null payload, which may be empty.

    The result has the revisit's ``record_id``, ``canonical_url`` and ``warc_date``, the ``outcome``, the
    ``source_record_id`` and ``source_date`` of the response, and the merged ``http_headers`` and the ``payload``.
    The last two are null unless the revisit is resolved. The other outcomes, in order of precedence, are:

    - ``other_profile``: neither the profile nor the status indicates "not modified"
    - ``no_url_or_date``
    - ``no_earlier_response``: a response with the same timestamp does not count as earlier
    - ``no_shared_validator``: neither ``ETag`` nor ``Last-Modified`` is present on both records
    - ``validator_mismatch``: ``ETag`` differs or, if either record lacks one, ``Last-Modified`` differs

    Ties between responses with the same timestamp go to the highest record id. Responses are deduplicated, while
    duplicate revisits each produce a row. The input may be arbitrarily skewed by URL.
    """
    record_id = F.col("record_id").cast("string")
    headers = F.filter(
        F.coalesce("http_headers", F.array()), lambda header: header["name"].isNotNull()
    )
    # Distinguishes records with duplicate or null ids without reading their payloads.
    version = F.xxhash64("target_uri", "http_headers").alias("version")
    source = F.struct(F.col("warc_date").alias("date"), record_id.alias("id"), version)
    is_revisit = null_as_false(F.lower("warc_type") == "revisit")
    is_full = (
        (F.lower("warc_type") == "response")
        & (F.col("http_status") == 200)
        & F.col("payload").isNotNull()
    )
    not_modified = F.coalesce(
        F.col("profile").endswith("/server-not-modified"), F.col("http_status") == 304
    )

    events = records.filter(
        is_revisit | (is_full & F.col("warc_date").isNotNull())
    ).select(
        record_id,
        canonical_url(F.col("target_uri")).alias("canonical_url"),
        "warc_date",
        not_modified.alias("not_modified"),
        F.when(is_revisit, headers).alias("new_headers"),
        F.when(~is_revisit, source).alias("source"),
    )
    responses = records.filter(is_full).select(
        source.alias("source"), headers.alias("old_headers"), "payload"
    )
    joined = _join_source_pages(_join_latest_source(events), responses)

    etags_match = _validators_match("etag")
    dates_match = _validators_match("last-modified")
    failure_reason = first_failed_check(
        {
            "other_profile": F.col("not_modified"),
            "no_url_or_date": F.col("canonical_url").isNotNull()
            & F.col("warc_date").isNotNull(),
            "no_earlier_response": F.col("source").isNotNull(),
            "no_shared_validator": F.coalesce(etags_match, dates_match).isNotNull(),
            "validator_mismatch": F.coalesce(etags_match, dates_match),
        }
    )
    is_resolved = F.col("outcome") == RESOLVED
    source_columns = {
        "source_record_id": F.col("source.id"),
        "source_date": F.col("source.date"),
        "http_headers": F.when(
            is_resolved, merge_headers(F.col("old_headers"), F.col("new_headers"))
        ),
        "payload": F.when(is_resolved, F.col("payload")),
    }
    classified = joined.withColumn(
        "outcome", with_pushdown_barrier(F.coalesce(failure_reason, F.lit(RESOLVED)))
    )
    return classified.select(
        "record_id",
        "canonical_url",
        "warc_date",
        "outcome",
        *alias_columns(source_columns)
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it lacks a scheme or host.

    The scheme and host are lowercased. Percent-encoded unreserved characters are decoded and other escapes are
    uppercased. User info, default port, fragment and tracking parameters are dropped, and the remaining parameters are
    sorted. ``.`` and ``..`` path segments are resolved, and an empty path becomes ``/``.
    """

    def normalize_components(trimmed_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(trimmed_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        origin = F.lower(F.concat(scheme, F.lit("://"), F.nullif(host, F.lit(""))))
        origin = F.regexp_replace(
            origin, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2"
        )
        parameters = F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
        )
        query = F.regexp_replace(
            F.array_join(F.sort_array(parameters), "&"), r"(?s)\A(?=.)", "?"
        )
        return F.concat(origin, let(path, _remove_dot_segments), query)

    def normalize_escape(part: Column) -> Column:
        decoded = F.unhex(F.substring(part, 2, 2)).cast("string")
        uppercased = F.upper(F.left(part, F.lit(3)))
        escape = F.when(part.rlike(_UNRESERVED_ESCAPE), decoded).otherwise(uppercased)
        return F.when(
            part.rlike("^%[0-9a-fA-F]{2}"), F.concat(escape, F.substr(part, F.lit(4)))
        ).otherwise(part)

    parts = F.split(F.btrim(url, F.lit(" \t\r\n<>")), "(?=%)")
    return let(
        F.array_join(F.transform(parts, normalize_escape), ""), normalize_components
    )


def merge_headers(stored: Column, new: Column) -> Column:
    """Merge ``new`` headers into ``stored``, replacing all stored headers of the same name (case-insensitive).

    New headers listed in ``PROTECTED_HEADERS`` or in the new ``Connection`` header are ignored.
    """
    hop_by_hop_names = F.split(
        F.lower(F.coalesce(_get_header(new, "connection"), F.lit(""))), r"\s*,\s*"
    )

    def get_name(header: Column) -> Column:
        return F.lower(header["name"])

    def filter_updates(excluded_names: Column) -> Column:
        return F.filter(
            new, lambda header: ~F.array_contains(excluded_names, get_name(header))
        )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            F.filter(
                stored,
                lambda old: ~F.exists(
                    updates, lambda update: get_name(update) == get_name(old)
                ),
            ),
            updates,
        )

    return let(
        let(
            F.concat(F.array(*map(F.lit, PROTECTED_HEADERS)), hop_by_hop_names),
            filter_updates,
        ),
        apply_updates,
    )


def _remove_dot_segments(path: Column) -> Column:
    """Return the absolute path with ``.`` and ``..`` segments resolved (RFC 3986, section 5.2.4)."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin(".", "./"), acc)
            .when(
                segment.isin("..", "../"), F.regexp_replace(acc, r"(?<=/)[^/]*+/\z", "")
            )
            .otherwise(F.concat(acc, segment))
        )

    resolved_path = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "(?<=/)"), F.lit("/"), apply_segment
    )
    return (
        F.when(path == "", "/").when(path.contains("/."), resolved_path).otherwise(path)
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.trim(
        F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
            "value"
        ]
    )


def _validators_match(validator: str) -> Column:
    """Compare a validator of the response and the revisit using weak comparison; null if either lacks it."""
    old, new = (
        F.regexp_replace(_get_header(F.col(column), validator), "^W/", "")
        for column in ("old_headers", "new_headers")
    )
    return old == new


def _join_latest_source(events: DataFrame) -> DataFrame:
    """As-of join each revisit to the ``source`` of the latest earlier response for its URL.

    Events are sorted into evenly sized slices. A revisit takes the latest earlier response within its slice, falling
    back to the latest one for its URL in preceding slices. The fallback table has one row per URL and slice.
    """
    sort_keys = ["warc_date", F.asc_nulls_first("source"), "record_id"]
    sliced = sort_into_slices(events, ["canonical_url", *sort_keys])
    slice_keys = ["canonical_url", SLICE]
    prior_slices_window = (
        Window.partitionBy("canonical_url")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_slice = sliced.groupBy(slice_keys).agg(F.max("source").alias("last"))
    fallbacks = latest_per_slice.select(
        *slice_keys, F.max("last").over(prior_slices_window).alias("carried")
    ).dropna()
    running_window = (
        Window.partitionBy(slice_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    revisits = sliced.withColumn("nearby", F.max("source").over(running_window)).filter(
        F.col("source").isNull()
    )
    source = F.when(F.col("canonical_url").isNotNull(), F.coalesce("nearby", "carried"))
    return (
        revisits.join(fallbacks, slice_keys, "left")
        .withColumn("source", source)
        .select(events.columns)
    )


def _join_source_pages(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each revisit to the headers and payload of its ``source``, shuffling the payloads only once.

    Hot keys are salted: their revisits are spread over several salt values, and the page is replicated for each.
    """
    indexed = materialize(
        revisits.withColumn("serial", F.monotonically_increasing_id()), "revisits"
    )
    salt_counts = indexed.groupBy("source").agg(
        F.ceil(F.count("*") / _REVISITS_PER_SALT).alias("pieces")
    )
    hot_keys = materialize(salt_counts.filter("pieces > 1"), "popular")
    num_salts = F.coalesce("pieces", F.lit(1))
    row_id = F.col("serial")
    salt = F.when(F.col("source").isNull(), row_id).otherwise(row_id % num_salts)
    replicated = join_lookup(responses, hot_keys, ["source"]).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # The two structs differ in field nullability. Joining on them would add a cast and shuffle the pages again.
    join_key = F.col("source").cast("string").alias("key")
    pages = (
        replicated.select("*", join_key)
        .groupBy("key", "piece")
        .agg(F.max(F.struct("payload", "old_headers")).alias("page"))
    )
    salted_revisits = join_lookup(indexed, hot_keys, ["source"]).select(
        "*", join_key, salt.alias("piece")
    )
    return salted_revisits.join(
        pages.select("key", "piece", "page.*"), ["key", "piece"], "left"
    )
