"""Tests for WARC revisit resolution. All archive records are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyloom.llm.revisits import canonical_url, resolve_revisits
from tallyloom.llm.warc_files import read_warc
from tests.llm.support import sort_rows
from tests.support import create_df

RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, http_status int, "
    "http_headers array<struct<name: string, value: string>>, payload binary, source string, outcome string"
)
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
URL = "http://example.org/"
ETAG_HEADERS = [("ETag", '"1"')]


def day_to_timestamp(day):
    return None if day is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day)


def response(name, day, headers=ETAG_HEADERS, url=URL, status=200, payload=b"page"):
    return (
        name,
        "response",
        url,
        day_to_timestamp(day),
        None,
        status,
        headers,
        payload,
        "clash",
        "clash",
    )


def revisit(name, day, headers=ETAG_HEADERS, url=URL, profile=NOT_MODIFIED_PROFILE):
    return (
        name,
        "revisit",
        url,
        day_to_timestamp(day),
        profile,
        304,
        headers,
        None,
        "clash",
        "clash",
    )


def test_assigns_expected_outcome_to_each_revisit(spark):
    last_modified = [("Last-Modified", "Mon, 01 Jan 2024 00:00:00 GMT")]
    records = [
        *[response("old", 1, payload=b"x" * 3_000_000)] * 2,
        response("tied-a", 5, [("ETag", '"0"')]),
        response("tied-b", 5, [("etag", '"2"'), *last_modified], payload=b""),
        response("failed", 6, status=500),
        response("cut", 6, payload=None),
        response("undated", None),
        response("nowhere", 0, url=None),
        response(None, 1, None, url="http://bare.example.org"),
        (None,) * 10,
    ]
    cases = [
        *[
            (
                revisit("weak", 2, [("ETAG", 'W/"1"')], "HTTP://Example.org:80#top"),
                "resolved",
                "old",
                3_000_000,
            )
        ]
        * 2,
        (revisit(None, 5, profile=None), "resolved", "old", 3_000_000),
        (revisit("by-date", 7, last_modified), "resolved", "tied-b", 0),
        (
            revisit("stale", 7, [*ETAG_HEADERS, *last_modified]),
            "validator_mismatch",
            "tied-b",
            None,
        ),
        (
            revisit("unlike", 2, [*last_modified, None, (None, "x"), ("ETag", None)]),
            "no_shared_validator",
            "old",
            None,
        ),
        (
            revisit("bare", 2, None, "http://bare.example.org/"),
            "no_shared_validator",
            None,
            None,
        ),
        (revisit("early", 1), "no_earlier_response", None, None),
        (revisit("no-url", 2, url=None), "no_url_or_date", None, None),
        (revisit("no-date", None), "no_url_or_date", None, None),
        (
            revisit("digest", 2, profile="revisit/identical-payload-digest"),
            "other_profile",
            "old",
            None,
        ),
    ]
    result = resolve_revisits(
        create_df(spark, RECORD_SCHEMA, records + [case[0] for case in cases])
    )
    actual = result.select(
        "record_id", "outcome", "source_record_id", F.length("payload")
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (record[0], *expected) for record, *expected in cases
    )


def test_only_permitted_headers_are_merged(spark):
    preserved = [
        ("Content-Length", "4"),
        ("Content-Type", "text/html"),
        ("X-Hop", "old"),
    ]
    updates = [
        *ETAG_HEADERS,
        ("set-cookie", "c"),
        ("set-cookie", "d"),
        ("Expires", "0"),
    ]
    excluded = [
        ("Content-Length", "0"),
        ("Connection", "close, X-Hop"),
        ("X-Hop", "new"),
        ("Keep-Alive", "max=5"),
    ]
    records = [
        response("a", 1, [("Set-Cookie", "a"), *preserved, *ETAG_HEADERS]),
        revisit("b", 2, excluded + updates),
    ]
    assert (
        list(
            map(
                tuple,
                resolve_revisits(create_df(spark, RECORD_SCHEMA, records))
                .first()
                .http_headers,
            )
        )
        == preserved + updates
    )


def test_skewed_url_matches_brute_force_search_across_partitions(spread_spark):
    rng = random.Random(4)
    urls = [URL] * 30 + [f"{URL}{n}" for n in range(10)]
    records = [
        (response if rng.random() < 0.03 else revisit)(
            f"r{n}", rng.randrange(90), url=rng.choice(urls)
        )
        for n in range(900)
    ]
    responses = [
        (url, date, record_id)
        for record_id, warc_type, url, date, *_ in records
        if warc_type == "response"
    ]
    expected = [
        (
            record_id,
            max(
                (row for row in responses if row[0] == url and row[1] < date),
                default=[None],
            )[-1],
        )
        for record_id, warc_type, url, date, *_ in records
        if warc_type == "revisit"
    ]
    result = resolve_revisits(create_df(spread_spark, RECORD_SCHEMA, records))
    assert sort_rows(
        result.select("record_id", "source_record_id").collect()
    ) == sort_rows(expected)


def test_all_revisits_of_a_hot_key_get_the_response_payload(spread_spark):
    records = [response("page", 0), *(revisit(f"r{n}", 1) for n in range(1700))]
    result = resolve_revisits(create_df(spread_spark, RECORD_SCHEMA, records))
    assert sort_rows(result.groupBy("outcome", "payload").count().collect()) == [
        ("resolved", b"page", 1700)
    ]
    key_shuffle_count = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(key#")
    )
    assert key_shuffle_count == 2


def test_canonical_urls(spark):
    cases = {
        " <HTTPS://user@Example.ORG:443?b=%2f&utm_source=x&a=1#top> ": "https://example.org/?a=1&b=%2F",
        "http://example.org:443/Path/%?gclid=1": "http://example.org:443/Path/%",
        "http://example.org:/%7euser/%41%2d%5f%5b%60%40%2520": "http://example.org/~user/A-_%5B%60%40%2520",
        "http://example.org/a/b/c/./../../g?up=../x": "http://example.org/a/g?up=../x",
        "http://example.org/../../a/%2e%2E/b/.": "http://example.org/b/",
        "http://example.org/a//../b/..": "http://example.org/a/",
        "http://example.org//.well-known/...//a./": "http://example.org//.well-known/...//a./",
        "http:///path": None,
        "not a url": None,
        "": None,
        None: None,
    }
    urls_df = create_df(spark, "url string", [(url,) for url in cases])
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_empty_input(spark):
    assert resolve_revisits(create_df(spark, RECORD_SCHEMA, [])).isEmpty()


def make_warc_record(warc_type, day, block, extra_fields=""):
    fields = f"WARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:{day}>\r\nWARC-Target-URI: {URL}\r\n{extra_fields}"
    header = f"WARC/1.1\r\n{fields}WARC-Date: 2024-01-0{day}T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_revisit_is_resolved_across_archive_files(spark, tmp_path):
    payload = b"\xff binary\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    response_record = make_warc_record(
        "response",
        2,
        b'HTTP/1.1 200 OK\r\nETag: "a:b"\r\nX-Long: one\r\n two\r\n\r\n' + payload,
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_warc_record("warcinfo", 1, b""))
        + gzip.compress(response_record)
    )
    (tmp_path / "b.warc").write_bytes(
        make_warc_record(
            "revisit", 3, b'HTTP/1.1 304 Not Modified\r\nETag: "a:b"\r\n\r\n'
        )
    )
    (row,) = resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    assert (row.record_id, row.outcome, row.source_record_id, row.payload) == (
        "urn:3",
        "resolved",
        "urn:2",
        payload,
    )
    assert list(map(tuple, row.http_headers)) == [
        ("X-Long", "one two"),
        ("ETag", '"a:b"'),
    ]


def test_warc_validators_are_used_only_when_missing_from_http_headers(spark, tmp_path):
    warc_fields = f'WARC-Profile: {NOT_MODIFIED_PROFILE}\r\nWARC-Etag: "1"\r\n'
    records = [
        make_warc_record("response", 1, b'HTTP/1.1 200 OK\r\nETag: "1"\r\n\r\npage'),
        make_warc_record("revisit", 2, b"", warc_fields),
        make_warc_record(
            "revisit", 3, b'HTTP/1.1 304 Not Modified\r\netag: "2"\r\n\r\n', warc_fields
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    result = resolve_revisits(read_warc(spark, str(tmp_path))).select(
        "record_id", "outcome", "http_headers"
    )
    assert sort_rows(result.collect()) == [
        ("urn:2", "resolved", ETAG_HEADERS),
        ("urn:3", "validator_mismatch", None),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", 1, b"HTTP/1.1 200 OK\r\n\r\npage")[:-8]
    )
    with pytest.raises(PythonException, match="damaged record"):
        read_warc(spark, str(tmp_path)).collect()
