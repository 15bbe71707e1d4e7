"""Column expressions for extracting text and metadata from a web page's HTML and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_VISIBLE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,32};"
_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=[\s"']*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*+=[\s"']*+([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]++)"

# Matches the last two labels, or three for country-code second-level domains such as "co.uk".
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation and footers from the HTML."""
    return F.regexp_replace(html, _NON_VISIBLE_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the primary language code from `<html lang>`, else a Content-Language meta tag, else null."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_PATTERNS
    )
    return F.lower(F.coalesce(*matches))


def extract_host(url: Column) -> Column:
    return F.btrim(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit("."))


def extract_domain(host: Column) -> Column:
    """Return the registered domain, or the host itself if it contains no dot."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or an empty string if there is none."""
    return F.regexp_extract(host, r"\.([^.]++)$", 1)
