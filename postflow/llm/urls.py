"""Column expressions for parsing URLs and extracting canonical and meta refresh links."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = (
    r"""(?i)<link(?=\s)[^<>]*\srel\s*=\s*["']?\s*canonical(?=[\s"'/>])[^<>]*"""
)
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta(?=\s)[^<>]*\shttp-equiv\s*=\s*["']?refresh(?=[\s"'/>])[^<>]*"""
)
_REFRESH_TARGET_PATTERN = r"""(?i)^[\s0-9.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; else empty."""
    return lowercase_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Drop the scheme and fragment and lowercase the host, as these do not distinguish pages.

    The result starts with ``://``, so its host and path can still be extracted. Non-URLs give null.
    """
    normalized = concat(
        lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
    )
    return when(url.contains("://"), normalized)


def resolve(base: Column, reference: Column) -> Column:
    """Resolve a link against ``base`` to a normalized URL, or null if it points to no page."""
    link = btrim(reference, lit(" \t\r\n"))
    root = concat(lit("://"), extract_host(base))
    base_dir = regexp_replace(concat(root, extract_path(base)), r"(?<!:/)/[^/]*\z", "")
    absolute = (
        when(link.rlike(f"{_SCHEME_PATTERN}//"), link)
        .when(link.rlike(f"{_SCHEME_PATTERN}|^#|^$"), None)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(root, link))
        .when(link.startswith("?"), concat(root, extract_path(base), link))
        .otherwise(concat(base_dir, lit("/"), link))
    )
    return transform(array(absolute), _remove_dot_segments)[0]


def extract_alias_urls(html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets, ignoring comments and scripts."""

    def extract_targets(markup: Column) -> Column:
        canonical = _extract_attribute(
            regexp_extract(markup, _CANONICAL_TAG_PATTERN, 0), "href"
        )
        refresh = _extract_attribute(
            regexp_extract(markup, _REFRESH_TAG_PATTERN, 0), "content"
        )
        targets = array(canonical, regexp_extract(refresh, _REFRESH_TARGET_PATTERN, 1))
        return F.filter(targets, lambda target: target != "")

    return transform(
        array(regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")), extract_targets
    )[0]


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1)
    unquoted = regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")
    return replace(unquoted, lit("&amp;"), lit("&"))


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = regexp_replace(path, r"/[^/]*\z", "")
        child = concat(path, lit("/"), segment)
        return when(segment == ".", path).when(segment == "..", parent).otherwise(child)

    segments = split(regexp_replace(extract_path(url), r"(/\.\.?)\z", "$1/"), "/")
    resolved_path = aggregate(
        F.slice(segments, 2, size(segments)), lit(""), apply_segment
    )
    path = when(extract_path(url).contains("/."), resolved_path).otherwise(
        extract_path(url)
    )
    return when(
        url.isNotNull(),
        concat(lit("://"), extract_host(url), path, _extract_url_part(url, 3)),
    )
