"""Resolve the 'not modified' revisit records of a web archive to their original responses.

A crawler that receives 304 Not Modified stores no body. The page at that time is the latest earlier full response
for the same canonical URL, provided their validators match, with its headers updated (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.llm.frames import bind_once, lookup, materialize
from wardsight.llm.urls import canonical_url
from wardsight.operators.series import Series, ffill
from wardsight.operators.versions import get_latest_versions

# One row per WARC record: the WARC fields, then the status, headers and body of its HTTP message.
RECORDS_SCHEMA = (
    "record_id string, record_type string, profile string, truncated string, url string, captured_at timestamp, "
    "status int, headers array<struct<name: string, value: string>>, payload binary"
)

# Headers that a 304 must not overwrite, because they describe the stored payload or are hop-by-hop.
PROTECTED_HEADERS = (
    *(
        "content-encoding",
        "content-length",
        "content-md5",
        "content-range",
        "content-type",
        "transfer-encoding",
    ),
    *(
        "connection",
        "keep-alive",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
    *("proxy-connection", "te", "trailer", "upgrade"),
)

# A URL is split into time ranges if its timestamp count exceeds both this threshold and one task's share of the total.
MIN_SPLIT_INSTANTS = 256

# A response with more revisits than this is salted across several tasks to avoid join skew.
REVISITS_PER_SALT = 64

_CAPTURE_KEYS = ["canonical_url", "original_at"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records`` (see `RECORDS_SCHEMA`), with its original response.

    Columns: the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the ``original_id`` and
    ``original_at`` of the latest strictly earlier full response (status 200, with a body, not truncated); the
    ``outcome``; and, for the first two outcomes, the merged ``headers`` and the ``payload``.

    - 'validated': the ETags match or, if either record lacks one, the Last-Modified dates match.
    - 'unvalidated': the records have no validator in common, so the match is based on the URL alone.
    - 'mismatch': a validator differs, so the server confirmed a version that is missing from the archive.
    - 'no_original': there is no such response, or the revisit has no timestamp or no absolute URL.

    Ties between responses with the same timestamp go to the greatest record id. Duplicate revisits are preserved.
    Null headers are treated as empty, an empty body counts as a body, and empty input gives empty output.
    """
    normalized = records.select(
        *(
            "record_id",
            "profile",
            "truncated",
            "url",
            "captured_at",
            "status",
            "payload",
        ),
        F.lower("record_type").alias("record_type"),
        canonical_url(F.col("url")).alias("canonical_url"),
        F.filter(
            F.coalesce("headers", F.array()), lambda header: header["name"].isNotNull()
        ).alias("headers"),
    )
    responses = normalized.filter(
        "record_type = 'response' AND status = 200 AND truncated IS NULL AND payload IS NOT NULL"
    )
    responses = responses.withColumnsRenamed(
        {"record_id": "original_id", "captured_at": "original_at"}
    )
    revisits = normalized.filter(
        "record_type = 'revisit' AND endswith(profile, 'server-not-modified')"
        " OR record_type IN ('revisit', 'response') AND status = 304"
    )
    revisits = materialize(
        revisits.select("record_id", "url", "canonical_url", "captured_at", "headers")
    )
    keyed_revisits = materialize(
        revisits.join(
            _find_prior_response_times(revisits, responses),
            ["canonical_url", "captured_at"],
            "left",
        )
    )

    outcome = F.when(F.col("original_at").isNull(), "no_original").otherwise(
        _validate_etag(F.col("stored_headers"), F.col("headers"))
    )
    is_resolved = F.col("outcome").isin("validated", "unvalidated")
    return (
        _join_original_responses(keyed_revisits, responses)
        .withColumn("outcome", outcome)
        .select(
            *(
                "record_id",
                "url",
                "canonical_url",
                "captured_at",
                "original_id",
                "original_at",
                "outcome",
            ),
            F.when(
                is_resolved, _merge_headers(F.col("stored_headers"), F.col("headers"))
            ).alias("headers"),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )


def _find_prior_response_times(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the timestamp of the latest earlier response for each revisit URL and timestamp.

    Timestamps are deduplicated before sorting, and heavily skewed URLs are split into time ranges.
    """
    revisit_events = revisits.selectExpr(
        "canonical_url", "captured_at AS at", "0 AS answers"
    )
    response_events = responses.selectExpr(
        "canonical_url", "original_at AS at", "1 AS answers"
    )
    events = materialize(
        revisit_events.union(response_events)
        .dropna()
        .distinct()
        .withColumn("turn", F.expr("2 * unix_micros(at) + answers"))
    )
    history = Series.of(events, ["canonical_url"], "turn", MIN_SPLIT_INSTANTS)
    filled = history.sweep({"original_at": ffill("IF(answers = 1, at, NULL)")})
    return materialize(
        filled.rows.filter("answers = 0").selectExpr(
            "canonical_url", "at AS captured_at", "original_at"
        )
    )


def _join_original_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each revisit to its original response. Only referenced payloads are shuffled, and hot keys are salted."""
    num_salts = F.ceil(F.count("*") / REVISITS_PER_SALT).alias("copies")
    referenced_keys = lookup(
        materialize(
            revisits.dropna(subset="original_at").groupBy(*_CAPTURE_KEYS).agg(num_salts)
        )
    )
    candidates = responses.select(
        *_CAPTURE_KEYS,
        "original_id",
        F.col("headers").alias("stored_headers"),
        "payload",
    )
    originals = get_latest_versions(
        candidates.join(referenced_keys, _CAPTURE_KEYS),
        _CAPTURE_KEYS,
        ["original_id", "stored_headers", "payload"],
    )
    originals = originals.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    ).drop("copies")
    row_hash = F.xxhash64("record_id", "captured_at")
    salted = revisits.join(referenced_keys, _CAPTURE_KEYS, "left").withColumn(
        "salt", F.coalesce(F.pmod(row_hash, "copies"), row_hash)
    )
    return salted.join(originals, [*_CAPTURE_KEYS, "salt"], "left")


def _normalize_header_name(header: Column) -> Column:
    return F.lower(F.trim(header["name"]))


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: _normalize_header_name(header) == name)[
        "value"
    ]


def _validate_etag(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the validation outcome from comparing ETags, falling back to Last-Modified.

    A strong ETag must equal the stored one; a weak ETag only needs the same opaque tag.
    """

    def get_header_pair(name: str) -> list[Column]:
        return [
            F.nullif(F.trim(F.get(_values(headers, name), 0)), F.lit(""))
            for headers in (stored_headers, revisit_headers)
        ]

    (stored_etag, etag), (stored_date, date) = get_header_pair("etag"), get_header_pair(
        "last-modified"
    )
    is_match = F.coalesce(
        (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag)),
        date == stored_date,
    )
    return (
        F.when(is_match, "validated")
        .when(~is_match, "mismatch")
        .otherwise("unvalidated")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the revisit's headers into the stored ones, skipping protected and hop-by-hop headers.

    The unchanged stored headers come first, followed by the updates.
    """
    hop_by_hop_names = F.split(
        F.lower(F.trim(F.concat_ws(",", _values(revisit_headers, "connection")))),
        r"\s*,\s*",
    )
    excluded_names = F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop_names)

    def apply_updates(updates: Column) -> Column:
        updated_names = F.transform(updates, _normalize_header_name)
        return F.concat(
            F.filter(
                stored_headers,
                lambda header: ~F.array_contains(
                    updated_names, _normalize_header_name(header)
                ),
            ),
            updates,
        )

    return bind_once(
        F.filter(
            revisit_headers,
            lambda header: ~F.array_contains(
                excluded_names, _normalize_header_name(header)
            ),
        ),
        apply_updates,
    )
