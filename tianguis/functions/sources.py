"""Source sites: which marketplace a URL belongs to, its page type and its site ID.

A URL's site is found first.  Then the URL is cut once into what precedes the site's domain, the
path segments behind it and the query.  Each page type is then a condition on those parts that also yields the page's ID, so no
rule has to read the whole URL.  Everything is a native expression and ignores case.  The first
site (in list order) whose domain occurs anywhere in the URL owns it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class UrlParts:
    """Columns for the parts of a URL around its site's domain, as ``with_parts`` adds them."""

    def __init__(self):
        self.before, self.query, self.segments = F.col("_before"), F.col("_query"), F.col("_segments")

    def segment(self, n: int) -> Column:
        """Path segment ``n``, from 1 on; empty where the path is shorter."""
        return F.coalesce(F.get(self.segments, F.lit(n)), F.lit(""))

    def named(self, n: int, name: str) -> Column:
        return F.lower(self.segment(n)) == name

    def after(self, name: str) -> Column:
        """The segment behind the first one called ``name``."""
        place = F.array_position(F.transform(self.segments, F.lower), name)
        return F.when(place > 0, F.get(self.segments, place.cast("int")))


def _start(text: Column, pattern: str) -> Column:
    """What the group of ``pattern`` matches at the start of ``text``; null where it does not."""
    return F.nullif(F.regexp_extract(text, "(?i)^" + pattern, 1), F.lit(""))


def _mercadolibre(u: UrlParts) -> dict[str, Column]:
    return {"product_id": _start(u.after("p"), r"(MLM\d+)"),
            "up_id": _start(u.after("up"), r"(MLMU\d+)"),
            "item_id": _start(u.segment(1), r"(?:MLM-)?(\d{6,15})"),
            "seller": F.when(u.named(1, "tienda"), _start(u.segment(2), r"(\d+)"))}


def _samsung(u: UrlParts) -> dict[str, Column]:
    return {"product": F.nullif(u.segment(2), F.lit(""))}


def _ebay(u: UrlParts) -> dict[str, Column]:
    return {"search": F.when(u.named(1, "sch") & u.named(2, "i.html"), _start(u.query, r"(?:.*&)?_nkw=([^&]+)")),
            "item": F.when(u.named(1, "itm"), _start(u.segment(2), r"(\d+)")),
            "store": F.when(u.named(1, "str"), F.nullif(u.segment(2), F.lit("")))}


def _amazon(u: UrlParts) -> dict[str, Column]:
    product = F.when(u.named(1, "dp"), u.segment(2)).when(u.named(1, "gp") & u.named(2, "product"), u.segment(3))
    return {"search": F.when(u.named(1, "s"), _start(u.query, "k=([^&]+)")),
            "product": _start(product, "([A-Z0-9]{10})")}


def _aliexpress(u: UrlParts) -> dict[str, Column]:
    return {"search": F.when(u.named(1, "w"), _start(u.segment(2), r"wholesale-([^.-]+)")),
            "product": F.when(u.named(1, "item"), _start(u.segment(2), r"(\d+)")),
            "category": _start(u.segment(1), r".+-([^-]+)$")}


def _begins(u: UrlParts, *starts: str) -> Column:
    return F.lower(u.segment(1)).rlike("^(" + "|".join(starts) + ")")


@dataclass(frozen=True)
class Site:
    """A source site: its page types that carry an ID, and when other pages are categories or searches."""

    name: str
    display_name: str
    domain: str
    market: str
    pages: Callable[[UrlParts], dict[str, Column]]
    category: Callable[[UrlParts], Column] = lambda u: F.lit(False)
    search: Callable[[UrlParts], Column] = lambda u: F.lit(False)
    enabled: bool = True


SITES = [
    Site("mercadolibre", "MercadoLibre México", "mercadolibre.com.mx", "MLM", _mercadolibre,
         category=lambda u: u.before.endswith("listado.") & _begins(u, "[a-z0-9-]"),
         search=lambda u: u.before.endswith("listado.") & _begins(u, "_containerid_")),
    Site("samsung", "Samsung México", "samsung.com", "MX", _samsung),
    Site("ebay", "eBay", "ebay.com", "US", _ebay, category=lambda u: u.named(1, "sch") & u.named(2, "i.html")),
    Site("amazon", "Amazon México", "amazon.com.mx", "MX", _amazon,
         category=lambda u: _begins(u, "s", "b", "electronics", "computers")),
    Site("aliexpress", "AliExpress", "aliexpress.com", "CN", _aliexpress,
         category=lambda u: _begins(u, "category", "categories")),
]


def source_name(url: Column, sites: list[Site] = SITES) -> Column:
    """Name of the first enabled site whose domain occurs in the URL, else null."""
    return F.coalesce(*[F.when(F.lower(url).contains(s.domain), F.lit(s.name)) for s in sites if s.enabled])


def with_parts(df: DataFrame, url: str, sites: list[Site]) -> DataFrame:
    """Add ``source`` and the parts of the URL around the first place where its site's domain occurs."""
    df = df.withColumn("source", source_name(F.col(url), sites))
    domain = F.coalesce(*[F.when(F.col("source") == s.name, F.lit(s.domain)) for s in sites])
    df = df.withColumn("_at", F.position(domain, F.lower(url)))
    df = df.withColumn("_rest", F.split_part(F.substr(F.col(url), F.col("_at") + F.length(domain)), F.lit("#"), F.lit(1)))
    return df.withColumns({
        "_before": F.lower(F.substr(F.col(url), F.lit(1), F.col("_at") - 1)),
        "_query": F.regexp_extract("_rest", r"(?s)\?(.*)", 1),
        "_segments": F.split(F.split_part(F.col("_rest"), F.lit("?"), F.lit(1)), "/")})


PARTS = ["_at", "_rest", "_before", "_query", "_segments", "_page"]


def _page(sites: list[Site]) -> Column:
    """Struct of ``kind`` and ``id``: the first page type of the URL's site that yields an ID."""
    pages = []
    for s in sites:
        found = [F.when(id_.isNotNull(), F.struct(F.lit(kind).alias("kind"), id_.alias("id")))
                 for kind, id_ in s.pages(UrlParts()).items()]
        pages.append(F.when(F.col("source") == s.name, F.coalesce(*found)))
    return F.coalesce(*pages)


def classify_urls(df: DataFrame, url: str = "url", sites: list[Site] = SITES) -> DataFrame:
    """Add ``source``, ``page_type`` and ``supported`` (a known, enabled source).

    Pages without an ID are ``category``, ``search`` or ``general``.
    """
    df = with_parts(df, url, sites).withColumn("_page", _page(sites))
    other = []
    for s in sites:
        u = UrlParts()
        other.append(F.when(F.col("source") == s.name, F.when(s.category(u), "category")
                            .when(s.search(u), "search").otherwise("general")))
    return df.withColumn("page_type", F.coalesce(F.col("_page.kind"), *other)) \
        .withColumn("supported", F.col("source").isNotNull()).drop(*PARTS)


def with_source_ids(df: DataFrame, url: str = "url", sites: list[Site] = SITES) -> DataFrame:
    """Add ``source``, ``id_kind`` (the page type that carries the ID) and ``source_id``."""
    df = with_parts(df, url, sites).withColumn("_page", _page(sites))
    return df.withColumns({"id_kind": F.col("_page.kind"), "source_id": F.col("_page.id")}).drop(*PARTS)


def source_table(spark: SparkSession, sites: list[Site] = SITES) -> DataFrame:
    """The sites as a small dimension: source_name, display_name, domain, market, enabled."""
    return spark.createDataFrame(
        [(s.name, s.display_name, s.domain, s.market, s.enabled) for s in sites],
        "source_name string, display_name string, domain string, market string, enabled boolean")


def attach_source_info(df: DataFrame, spark: SparkSession, source: str | None, url: str,
                       sites: list[Site] = SITES) -> DataFrame:
    """Add source metadata, market and ``supported`` by source name, else by URL domain.

    The dimension has one row per configured site (a handful), so it is
    broadcast; the large side is never shuffled.
    """
    key = source_name(F.col(url), sites)
    if source is not None:
        known = F.lower(F.trim(F.col(source)))
        key = F.when(known.isin([s.name for s in sites]), known).otherwise(key)
    keyed = df.withColumn("_source_key", key)
    joined = keyed.join(F.broadcast(source_table(spark, sites)), F.col("_source_key") == F.col("source_name"), "left")
    return joined.select(*df.columns, "source_name", "display_name", "domain", "market",
                         F.coalesce(F.col("enabled"), F.lit(False)).alias("supported"))
