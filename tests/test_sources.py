import re

import pytest

from tianguis import schemas
from tianguis.functions import site_rules
from tianguis.functions import sources as src
from tianguis.plans import sources

# Made-up URLs: one or more for each page type of each site.
URLS = [
    ("http://www.mercadolibre.com.mx/taza-azul/p/MLM777?pos=2", "mercadolibre", "product_id", "MLM777"),
    ("https://MERCADOLIBRE.com.mx/taza/UP/mlmu42#a", "mercadolibre", "up_id", "mlmu42"),
    ("https://articulo.mercadolibre.com.mx/MLM-700123-taza-azul", "mercadolibre", "item_id", "700123"),
    ("https://articulo.mercadolibre.com.mx/MLM-70012", "mercadolibre", "general", None),
    ("https://listado.mercadolibre.com.mx/tienda/88/ofertas", "mercadolibre", "seller", "88"),
    ("https://listado.mercadolibre.com.mx/tazas-y-platos/", "mercadolibre", "category", None),
    ("https://listado.mercadolibre.com.mx/_ContainerId_9", "mercadolibre", "search", None),
    ("https://mercadolibre.com.mx", "mercadolibre", "general", None),
    ("https://www.samsung.com/mx/lavadoras/modelo-9/", "samsung", "product", "lavadoras"),
    ("https://www.samsung.com/mx/", "samsung", "general", None),
    ("https://www.ebay.com/sch/i.html?_from=R1&_nkw=blue%20cup&_pgn=2", "ebay", "search", "blue%20cup"),
    ("https://www.ebay.com/sch/i.html?_pgn=2", "ebay", "category", None),
    ("https://www.ebay.com/itm/5500?hash=1", "ebay", "item", "5500"),
    ("https://www.ebay.com/str/cups-and-more", "ebay", "store", "cups-and-more"),
    ("https://www.amazon.com.mx/s?k=taza+azul&page=3", "amazon", "search", "taza+azul"),
    ("https://www.amazon.com.mx/gp/product/X123456789/ref=a", "amazon", "product", "X123456789"),
    ("https://www.amazon.com.mx/electronics-tazas", "amazon", "category", None),
    ("https://www.amazon.com.mx/gp/cart", "amazon", "general", None),
    ("https://www.aliexpress.com/w/wholesale-cups-blue.html", "aliexpress", "search", "cups"),
    ("https://www.aliexpress.com/item/31337.html", "aliexpress", "product", "31337"),
    ("https://www.aliexpress.com/blue-cups-9", "aliexpress", "category", "9"),
    ("https://www.aliexpress.com/categories/3", "aliexpress", "category", None),
    ("https://go.example/?to=ebay.com", "ebay", "general", None),
    ("https://go.example/itm/1", None, None, None),
]


def test_page_types_and_ids(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URLS] + [(None,)], "url string")
    got = {r["url"]: (r["source"], r["page_type"], r["supported"]) for r in src.classify_urls(df).collect()}
    ids = {r["url"]: r["source_id"] for r in src.with_source_ids(df).collect()}
    for url, source, kind, sid in [*URLS, (None, None, None, None)]:
        assert got[url] == (source, kind, source is not None), url
        assert ids[url] == sid, url


def test_attach_source_info(spark):
    df = spark.createDataFrame([(1, "ebay", "https://www.mercadolibre.com.mx/MLM123456"),
                                (2, "other_feed", "https://www.mercadolibre.com.mx/MLM123456"),
                                (3, None, "https://elsewhere.example/"),
                                (4, " Amazon ", None)], "seq int, source string, permalink string")
    got = {r["seq"]: (r["source_name"], r["market"], r["supported"])
           for r in src.attach_source_info(df, spark, "source", "permalink").collect()}
    assert got == {1: ("ebay", "US", True), 2: ("mercadolibre", "MLM", True), 3: (None, None, False),
                   4: ("amazon", "MX", True)}


@pytest.mark.parametrize("job", [sources.classify_urls, sources.source_ids, sources.attach_source_info])
def test_jobs_keep_every_row(spark, sf001, job):
    out = job(spark, sf001)
    base = sources.url_inventory(spark, sf001) if job is not sources.attach_source_info else \
        spark.read.parquet(f"{sf001}/scraped_items.parquet")
    assert out.count() == base.count()


def rule(order, site, domain, patterns=None, category=None, search=None, market=None):
    return order, site, site.title(), domain, patterns, category, search, market


# Made-up rules: the second site's domain is part of the first one's.
RULES = [
    rule(2, "tazas", r"tazas\.example", [("item", r"/i/(\d+)"), ("tag", r"/(?:t-([a-z]*)|tag)"), ("none", None)], "/c/", r"[?&]q=", "MX"),
    rule(1, "tazas_outlet", r"outlet\.tazas\.example", [("item", r"/i/\d+")]),
    rule(3, "any", r"example", None, None, "/s/"),
]


def test_site_rules_from_a_table(spark):
    urls = {
        "https://tazas.example/i/12?q=a": ("tazas", "item", "12", "MX", True),
        "HTTPS://TAZAS.EXAMPLE/I/12": ("tazas", "item", "12", "MX", True),
        "https://tazas.example/t-azul": ("tazas", "tag", "azul", "MX", True),
        "https://tazas.example/t-": ("tazas", "tag", "", "MX", True),
        "https://tazas.example/tag/t-azul": ("tazas", "tag", None, "MX", True),
        "https://tazas.example/c/1?q=a": ("tazas", "category", None, "MX", True),
        "https://tazas.example/?q=a": ("tazas", "search", None, "MX", True),
        "https://outlet.tazas.example/i/12": ("tazas_outlet", "item", None, None, True),
        "https://go.example/?to=tazas.example": ("tazas", "general", None, "MX", True),
        "https://go.example/s/": ("any", "search", None, None, True),
        "https://go.test/": (None, None, None, None, False), "": (None, None, None, None, False), None: (None, None, None, None, False),
    }
    rules = spark.createDataFrame(RULES, schemas.SITE_RULES)
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: tuple(r)[1:] for r in site_rules.apply_site_rules(df, rules).collect()}
    assert got == urls
    more = rules.unionByName(spark.createDataFrame([rule(9, "new", r"\.test/")], schemas.SITE_RULES))
    changed = {r["url"] for r in site_rules.apply_site_rules(df, more).collect() if tuple(r)[1:] != urls[r["url"]]}
    assert changed == {"https://go.test/"}


def test_a_new_site_needs_only_a_rule_file(spark, scratch_dir, sf0001):
    """The crawl tables hold links of a site that the given rules alone describe."""
    folder = f"{scratch_dir}/rules"
    spark.createDataFrame([rule(1, "feria", r"mercadolibre\.com\.mx", [("product", r"/p/(MLM\d+)")], market="MLM")], schemas.SITE_RULES) \
        .write.parquet(f"{folder}/site_rules.parquet")
    kinds = {(r["source"], r["page_type"]) for r in sources.classify_urls(spark, sf0001, folder).distinct().collect() if r["supported"]}
    assert kinds == {("feria", "product"), ("feria", "general")}
    ids = sources.source_ids(spark, sf0001, folder).filter("id_kind = 'product'")
    assert not ids.isEmpty() and ids.filter("source_id not ilike 'MLM%'").isEmpty()
    info = sources.attach_source_info(spark, sf0001, folder).filter("supported")
    assert {(r["source_name"], r["market"]) for r in info.select("source_name", "market").distinct().collect()} == {("feria", "MLM")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_site_rules_match_regular_expressions_row_by_row(spark, request, which):
    folder = request.getfixturevalue(which)
    rules = sorted(spark.read.parquet(f"{folder}/site_rules.parquet").collect(), key=lambda r: r["site_order"])
    find = lambda pattern, url: re.search(pattern, url, re.IGNORECASE) if pattern is not None else None

    def page(url):
        site = next((r for r in rules if url and find(r["domain_pattern"], url)), None)
        if site is None:
            return None, None, None, None, False
        for entry in site["url_patterns"] or []:
            if hit := find(entry["regex"], url):
                return site["site"], entry["name"], hit.group(1), site["market"], True
        kind = "category" if find(site["category_pattern"], url) else "search" if find(site["search_pattern"], url) else "general"
        return site["site"], kind, None, site["market"], True

    urls = spark.read.parquet(f"{folder}/product_urls.parquet").collect()
    got = sources.apply_site_rules(spark, folder).collect()
    assert sorted(map(repr, ((r["url_id"], *page(r["url"])) for r in urls))) == sorted(map(repr, map(tuple, got)))
