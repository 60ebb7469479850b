"""Column expressions for extracting and normalizing URL domains."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

_AUTHORITY_PATTERN = r"\A[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
_PORT_OR_WWW_PATTERN = r":[0-9]+\z|\Awww\."


def url_domain(url: Column) -> Column:
    """Extract a URL's authority, preserving case, user info, port and `www.`.

    Leading whitespace and any tabs or line breaks are ignored, as in browsers. Returns an empty
    string if the URL has no authority, and null for a null URL. `parse_url` is not used because
    it rejects the entire URL if the path contains a space.
    """
    # The `contains` checks are much cheaper than the regex replacement, which few URLs need.
    has_tab_or_newline = url.contains("\t") | url.contains("\n") | url.contains("\r")
    cleaned_url = when(
        has_tab_or_newline, regexp_replace(url, "[\t\n\r]", "")
    ).otherwise(url)
    return regexp_extract(cleaned_url, _AUTHORITY_PATTERN, 1)


def normalize_domain(domain: Column | str) -> Column:
    """Trim and lowercase a domain, then strip user info, the port and one leading `www.`."""
    host_and_port = substring_index(lower(trim(domain)), "@", -1)
    return regexp_replace(host_and_port, _PORT_OR_WWW_PATTERN, "")
