"""Column expressions for parsing URLs. They accept any string and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparklingo.llm.frames import WHITE_SPACE

# Optional scheme and userinfo, then host, port, path and query (based on RFC 3986, appendix B).
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*\]|[^/:?#]*)(?::([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_DEFAULT_PORTS = ("", "80", "443")


def host_labels(url: Column) -> Column:
    """Split the host into lowercase labels, left to right. An IP address is a single label."""
    host = F.btrim(_extract_url_part(url, 1), F.lit("."))
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        _split_non_empty(host, r"\.")
    )


def path_segments(url: Column) -> Column:
    """Split the path into lowercase segments, percent-decoding it when possible."""
    path = _extract_url_part(url, 3)
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return _split_non_empty(F.lower(F.coalesce(decoded, path)), "/")


def reversed_host(url: Column) -> Column:
    """Return the host in reverse order, as in `org,example,blog`, dropping a leading `www`."""
    return F.regexp_replace(F.array_join(F.reverse(host_labels(url)), ","), ",www$", "")


def surt_key(url: Column) -> Column:
    """Build a SURT key, which sorts a domain's pages together: `org,example)/path?a=1&b=2`.

    Case, scheme, userinfo, default port, fragment and query parameter order are ignored. Keys
    contain no whitespace or control characters, and a null URL maps to `)/`.
    """
    url = F.coalesce(url, F.lit(""))
    port = _extract_url_part(url, 2)
    path = _extract_url_part(url, 3)
    query = F.array_join(
        F.sort_array(_split_non_empty(_extract_url_part(url, 4), "&")), "&"
    )
    key = F.concat(
        F.concat_ws(":", reversed_host(url), F.when(~port.isin(*_DEFAULT_PORTS), port)),
        F.lit(")"),
        F.concat_ws(
            "?", F.when(path == "", "/").otherwise(path), F.nullif(query, F.lit(""))
        ),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.lower(F.btrim(url, F.lit(WHITE_SPACE))), _URL_PATTERN, group
    )


def _split_non_empty(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")
