"""The three domain rules of the warehouse.

Each layer derives a story's domain differently, and each rule is kept where
it is used, so Gold and the analytics can disagree on the same URL:

* HN Gold: the URL's authority exactly as written, else the HN host.
* Dev.to Gold: drop a lower-case scheme, cut at '/', lower-case, keep www.
* Analytics: drop the scheme and www. in any case, cut at '/', lower-case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HN_HOST = "news.ycombinator.com"
HN_ITEM_URL = "https://news.ycombinator.com/item?id="


def hn_permalink(item_id: Column) -> Column:
    """The HN discussion page of an item."""
    return F.concat(F.lit(HN_ITEM_URL), item_id)


def hn_gold_domain(url: Column) -> Column:
    """Authority of a URL with a scheme and '//', case, www., port and user
    info kept; the HN host otherwise."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.when(url.isNotNull() & (authority != ""), authority).otherwise(F.lit(HN_HOST))


def devto_gold_domain(url: Column) -> Column:
    """Dev.to Gold rule; 'unknown' when nothing is left."""
    host = F.split_part(F.regexp_replace(url, r"^https?://", ""), F.lit("/"), F.lit(1))
    return F.lower(F.when(host != "", host).otherwise(F.lit("unknown")))


def analytics_domain(url: Column) -> Column:
    """Analytics rule; may be empty, which callers drop. A port or a '?'
    before the first slash stays."""
    host = F.split_part(F.regexp_replace(url, r"(?i)^https?://", ""), F.lit("/"), F.lit(1))
    return F.lower(F.regexp_replace(host, r"(?i)^www\.", ""))
