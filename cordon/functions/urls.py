"""Relative URL resolution per RFC 3986, section 5.2. URLs are not percent-encoded or trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
# Capture groups: origin (scheme and host), path, query, fragment.
_URL_PARTS = rf"(?s)\A((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)([^#]*)(.*)"


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against the absolute URL ``base_url``."""
    origin, path, query, _ = _split(base_url)
    base_dir = when(path == "", "/").otherwise(regexp_extract(path, "(?s).*/", 0))
    merged = (
        when(link.rlike(rf"\A{_SCHEME}"), link)
        .when(link.startswith("//"), concat(regexp_extract(base_url, _SCHEME, 0), link))
        .when(link.startswith("/"), concat(origin, link))
        .otherwise(concat(origin, base_dir, link))
    )
    return (
        when(
            (link == "") | link.startswith("#"), concat(origin, path, query, link)
        ).when(link.startswith("?"), concat(origin, path, link))
        # Bind the merged URL to a lambda argument so it is evaluated once, however often it is referenced.
        .otherwise(transform(array(merged), _remove_dot_segments)[0])
    )


def _split(url: Column) -> list[Column]:
    return [regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3, 4)]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(path, r"/?[^/]*\z", ""))
            .when(segment == "/.", path)
            .otherwise(concat(path, segment))
        )

    origin, path, query, fragment = _split(url)
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    normalized = concat(
        origin, aggregate(segments, lit(""), apply_segment), query, fragment
    )
    return when(url.contains("/."), normalized).otherwise(url)
