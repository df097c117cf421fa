"""URL rules of shop sites, compiled from a table into one Spark expression.

A rule row names a site, its market, a pattern for its domain and patterns for its pages.  A new
site is a new row.  Patterns are found anywhere in a URL and ignore case; a null pattern never
matches.  A URL belongs to the first site, by ``site_order``, whose domain pattern it matches.
Only that site's page patterns are then tried.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

PAGE = "struct<site: string, url_type: string, source_id: string, market: string>"


def _found(url: Column, pattern: str | None) -> Column:
    return F.lit(False) if pattern is None else url.rlike(f"(?i){pattern}")


def _caught(url: Column, pattern: str) -> Column:
    """What the first group catches at the first match: null if it takes no part there or if there is none.

    Spark gives an empty text both for a group without part and for one that catches nothing.  They
    are told apart by a reference back to the group, which only matches if it took part.
    """
    groups = re.compile(pattern).groups
    if not groups:
        return F.lit(None).cast("string")
    took_part = rf"(?is)^(?:(?!(?:{pattern})).)*+(?>{pattern})\{groups + 1}"
    text = F.regexp_extract(url, f"(?i){pattern}", 1)
    return F.when((text != "") | url.rlike(took_part), text)


def site_page(url: Column, rules: list[Row]) -> Column:
    """Struct of ``site``, ``url_type``, ``source_id`` and ``market``; null if no site claims the URL."""
    claims = []
    for rule in sorted(rules, key=lambda r: (r["site_order"], r["site"])):
        page = lambda kind, found, r=rule: F.struct(F.lit(r["site"]).alias("site"), F.lit(kind).alias("url_type"),
                                                    found.alias("source_id"), F.lit(r["market"]).alias("market")).cast(PAGE)
        no_id = F.lit(None).cast("string")
        kinds = F.when(F.lit(False), page(None, no_id))
        for entry in rule["url_patterns"] or []:
            if entry["regex"] is not None:
                kinds = kinds.when(_found(url, entry["regex"]), page(entry["name"], _caught(url, entry["regex"])))
        kinds = kinds.when(_found(url, rule["category_pattern"]), page("category", no_id)) \
            .when(_found(url, rule["search_pattern"]), page("search", no_id)).otherwise(page("general", no_id))
        claims.append(F.when(_found(url, rule["domain_pattern"]), kinds))
    return F.when(url != "", F.coalesce(*claims, F.lit(None).cast(PAGE)))


def apply_site_rules(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``site``, ``url_type``, ``source_id``, ``market`` and ``supported`` by a table of rules.

    The rules are read once when the plan is built: a row for each site, so they are few.
    """
    page = urls.withColumn("_page", site_page(F.col(url), rules.collect()))
    return page.select(*urls.columns, "_page.*", F.col("_page.site").isNotNull().alias("supported"))
