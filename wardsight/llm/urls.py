"""URL canonicalization, so that equivalent URLs compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsight.llm.frames import bind_once

# Query parameters that only identify the traffic source.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid)(=|$)"
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    The scheme and host are lowercased, percent escapes are uppercased, and query parameters are sorted. Enclosing
    angle brackets, credentials, default ports, dot segments, tracking parameters and the fragment are removed.
    """

    def normalize_components(trimmed_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(trimmed_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        origin = F.regexp_replace(
            F.lower(F.concat(scheme, host)),
            r"^(?:(http:.*):80|(https:.*):443)$",
            "$1$2",
        )
        parameters = F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
        )
        query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
        return F.when(
            trimmed_url.rlike(_URL_PATTERN),
            F.concat_ws("?", F.concat(origin, _remove_dot_segments(path)), query),
        )

    return bind_once(
        _uppercase_percent_escapes(F.regexp_replace(url, r"^[\s<]+|[\s>]+$", "")),
        normalize_components,
    )


def _uppercase_percent_escapes(url: Column) -> Column:
    def uppercase_escape(part: Column) -> Column:
        return F.when(
            part.rlike(r"^%\p{XDigit}{2}"),
            F.overlay(part, F.upper(part.substr(1, 3)), 1),
        ).otherwise(part)

    return F.array_join(F.transform(F.split(url, "(?=%)"), uppercase_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.regexp_replace(path, r"(/\.\.?)$", "$1/").substr(2, 2**31 - 1), "/"
    )
    return F.aggregate(segments, F.lit(""), resolve_segment)
