"""Tests for WARC revisit resolution on synthetic crawl records."""

import random
from bisect import bisect_left
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tests.llm.corpora import create_test_df
from wardsight.llm import revisits
from wardsight.llm.urls import canonical_url

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_record(kind, record_id, url, epoch_seconds, headers=(), **overrides):
    fields = {
        "record_id": record_id,
        "record_type": kind,
        "profile": None,
        "truncated": None,
        "url": url,
    }
    fields |= {
        "captured_at": epoch_seconds and datetime.fromtimestamp(epoch_seconds, UTC),
        "status": 200,
        "headers": headers,
    }
    fields |= (
        {"payload": f"{record_id} body".encode()}
        if kind == "response"
        else {"payload": None, "status": None}
    )
    return tuple((fields | overrides).values())


def make_response(*args, **overrides):
    return make_record("response", *args, **overrides)


def make_revisit(*args, **overrides):
    return make_record("revisit", *args, **{"profile": REVISIT_PROFILE} | overrides)


def resolve_records(spark, records):
    records_df = create_test_df(spark, records, revisits.RECORDS_SCHEMA)
    return revisits.resolve_revisits(
        records_df.withColumns(
            dict.fromkeys(["outcome", "canonical_url", "salt"], F.lit(0))
        )
    ).collect()


def test_canonicalizes_urls(spark):
    cases = {
        " <HTTP://user@Example.COM:80> ": "http://example.com/",
        "https://example.com:443/A/./b/../c%2f?b=2&utm_source=x&a=1#top": "https://example.com/A/c%2F?a=1&b=2",
        "https://example.com:80/a/b/..?gclid=1": "https://example.com:80/a/",
        "http://example.com/../a//b/": "http://example.com/a//b/",
        "no url": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_validates_each_revisit_against_latest_prior_complete_response(spark):
    url_a = "http://a.example/"
    url_b = "http://b.example/"
    last_modified = ("Last-Modified", "Mon")
    records = [
        make_response("old", url_a, 10, [("ETag", '"1"')]),
        *[
            make_response(
                "new", "HTTP://A.example:80/#x", 20, [("etag", '"2"'), last_modified]
            )
        ]
        * 2,
        make_response("failed", url_a, 21, status=500),
        make_response("cut", url_a, 22, truncated="length"),
        make_response("bodiless", url_a, 23, payload=None),
        make_response("undated", url_a, None),
        make_response("tie-1", url_b, 10, None),
        make_response(
            "tie-2", url_b, 10, [("ETag", 'W/"1"'), (None, None), None], payload=b""
        ),
        make_revisit("early", url_a, 5),
        make_revisit("same-instant", url_a, 20, [("ETag", '"1"')]),
        *[make_revisit("weak", url_a + "?utm_medium=x", 30, [("ETAG", 'W/"2"')])] * 2,
        make_revisit("stale", url_a, 31, [("ETag", '"1"'), last_modified]),
        make_revisit("by-date", url_a, 32, [last_modified]),
        make_revisit("other-date", url_a, 33, [("Last-Modified", "Tue")]),
        make_response("plain-304", url_a, 34, None, status=304),
        make_revisit("strong-for-weak", url_b, 30, [("ETag", '"1"')]),
        make_revisit("after-tie", url_b, 31, [("ETag", 'W/"1"')]),
        make_revisit("no-time", url_a, None),
        make_revisit(None, None, 40),
        make_revisit(
            "same-digest",
            url_a,
            50,
            profile=REVISIT_PROFILE.replace(
                "server-not-modified", "identical-payload-digest"
            ),
        ),
        (None,) * 9,
    ]
    resolved = resolve_records(spark, records)
    assert len(resolved) == 12
    assert {
        row.record_id: (row.outcome, row.original_id, row.payload) for row in resolved
    } == {
        "early": ("no_original", None, None),
        "same-instant": ("validated", "old", b"old body"),
        "weak": ("validated", "new", b"new body"),
        "stale": ("mismatch", "new", None),
        "by-date": ("validated", "new", b"new body"),
        "other-date": ("mismatch", "new", None),
        "plain-304": ("unvalidated", "new", b"new body"),
        "strong-for-weak": ("mismatch", "tie-2", None),
        "after-tie": ("validated", "tie-2", b""),
        "no-time": ("no_original", None, None),
        None: ("no_original", None, None),
    }


def test_updates_only_allowed_headers(spark):
    stored_headers = [
        ("Content-Length", "9"),
        ("Link", "a"),
        ("Link", "b"),
        ("Server", "s"),
        ("Content-Type", "text/html"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("link", "c"),
        ("Age", "1"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "1"),
    ]
    url, body = "http://a.example/", b"long " * 10**6
    [resolved] = resolve_records(
        spark,
        [
            make_response("page", url, 1, stored_headers, payload=body),
            make_revisit("again", url, 2, revisit_headers),
        ],
    )
    assert resolved.headers == [
        stored_headers[0],
        *stored_headers[3:],
        ("link", "c"),
        ("Age", "1"),
    ]
    assert resolved.payload == body


def test_salting_skewed_url_does_not_change_result(splitting_spark):
    rng, url = random.Random(0), "http://hot.example/"
    response_times = sorted(rng.sample(range(100, 1000), 6))
    revisit_times = rng.choices(range(1, 1000), k=1500)
    records = [make_response(str(ts), url, ts) for ts in response_times] + [
        make_revisit(str(n), url, ts) for n, ts in enumerate(revisit_times)
    ]
    original_ids = [None, *map(str, response_times)]
    expected = [
        (str(n), original_ids[bisect_left(response_times, ts)])
        for n, ts in enumerate(revisit_times)
    ]
    assert sorted(
        (row.record_id, row.original_id)
        for row in resolve_records(splitting_spark, records)
    ) == sorted(expected)


def test_empty_input_returns_no_revisits(spark):
    assert resolve_records(spark, []) == []
