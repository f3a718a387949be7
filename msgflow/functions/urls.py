"""URL parts split as text.

Links in messages are often written without a scheme, with ports, upper-case
hosts or app links, so these work on the text rather than a URL parser: the
host keeps its port and case, the path keeps its '#fragment', and a parameter
name matches as a substring ('id=' also matches 'xid=').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes stripped before the host; app links only before the host.
WEB_SCHEMES = ("http://", "https://")
APP_SCHEME = "android-app://"


def _strip(col: Column, prefixes) -> Column:
    for p in prefixes:
        col = F.replace(col, F.lit(p), F.lit(""))
    return col


def url_host(url: Column) -> Column:
    """Text before the first '/' and then the first '?', once schemes are removed."""
    s = _strip(url, (APP_SCHEME, *WEB_SCHEMES))
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column) -> Column:
    """Text after the first '/' up to the first '?'; '' for a bare host with a
    query; a bare host without one is its own path."""
    s = _strip(url, WEB_SCHEMES)
    slash = F.instr(s, "/")
    tail = F.when(slash > 0, s.substr(slash + 1, F.length(s) + 1)).when(F.instr(s, "?") > 0, F.lit("")).otherwise(s)
    return F.split_part(tail, F.lit("?"), F.lit(1))


def url_parameter(url: Column, name: str) -> Column:
    """Value after the first 'name=' up to the next '&'; NULL when absent or empty."""
    key = f"{name}="
    pos = F.instr(url, key)
    rest = url.substr(pos + len(key), F.length(url) + 1)
    value = F.split_part(rest, F.lit("&"), F.lit(1))
    return F.when(pos > 0, F.nullif(value, F.lit("")))
