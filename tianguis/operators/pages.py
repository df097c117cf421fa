"""Extraction jobs over the ``captures`` page table.

Every captured page goes through one Python pass (:func:`with_page_facts`)
that turns its HTML into candidate strings.  The pass runs *before* captures
are reduced to one per URL, so the shuffle that picks the latest capture moves
small facts instead of whole documents.  All choices after that (which title
or price wins, which link is a product, how IDs and keys are derived) are
native Spark expressions, mostly higher-order array functions evaluated
inside the row, so a page never needs a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.functions import html_facts
from tianguis.functions.identity import add_listing_keys
from tianguis.functions.jsonvals import field, kind
from tianguis.functions.text import decimal_text_to_double

DROPPED_CARD_LINKS = ["/tienda/", "/publi/", "/advertising/"]
DROPPED_BARE_LINKS = ["/tienda/", "/_CustId_", "/publi/", "/advertising/"]
STORE_URL_PREFIX = profile.LISTING_BASE + "/tienda/"
MIN_TITLE = 3
PUSHED_URLS = 100


def is_ok(status: Column, html: Column) -> Column:
    """A good capture: HTTP 200 with a document."""
    return (status == 200) & html.isNotNull()


def page_kind(url: Column) -> Column:
    """``seller``, ``category`` or ``detail`` from the shape of a captured URL."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return (F.when(url.contains("_CustId_") | url.contains("/tienda/"), F.lit("seller"))
            .when(host.startswith("listado."), F.lit("category"))
            .otherwise(F.lit("detail")))


def is_detail_url(url: Column) -> Column:
    """Item detail permalinks: an item, catalog or unified path off the listing host."""
    return ((url.contains("/MLM") | url.contains("/p/") | url.contains("/up/"))
            & ~url.contains("listado."))


def latest_captures(captures: DataFrame, keep_html: bool = True) -> DataFrame:
    """One row per URL: its latest good capture, else its latest capture.

    Ties on ``fetched_at`` go to the larger status, then the longer document.
    With ``keep_html`` the chosen capture's ``html`` is kept for later jobs;
    without it the document never enters the shuffle: its length and
    presence are computed where the page is read.
    """
    pages = captures.select("url", "status", "fetched_at",
                            is_ok(F.col("status"), F.col("html")).alias("ok"),
                            F.coalesce(F.length("html"), F.lit(-1)).alias("_len"),
                            *(["html"] if keep_html else []))
    order = F.struct("ok", "fetched_at", "status", "_len")
    chosen = F.max_by(F.struct("status", "fetched_at", "ok", *(["html"] if keep_html else [])), order)
    return (pages.groupBy("url")
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("n_captures"))
            .select("url", "c.status", "c.fetched_at", "c.ok", "n_captures", *(["c.html"] if keep_html else [])))


def write_by_url(captures: DataFrame, path: str, rows_per_group: int = 1_000) -> None:
    """Write captures sorted by URL, with a Bloom filter on it, so that lookups skip most of the files.

    Row groups are kept small: a page's document is far larger than the index entry of its group.
    """
    captures.repartitionByRange("url").sortWithinPartitions("url").write \
        .option("parquet.bloom.filter.enabled#url", "true").option("parquet.block.row.count.limit", str(rows_per_group)).parquet(path)


def captures_of(captures: DataFrame, urls: DataFrame) -> DataFrame:
    """The captures of the pages in ``urls``.

    Up to ``PUSHED_URLS`` of them become a filter that Parquet checks against the index of its row groups;
    more are joined.
    """
    few = [r["url"] for r in urls.select("url").distinct().limit(PUSHED_URLS + 1).collect()]
    if len(few) > PUSHED_URLS:
        return captures.join(urls.select("url"), "url", "left_semi")
    wanted = F.lit(False)
    for url in few:
        wanted = wanted | (F.col("url") == url)
    return captures.filter(wanted)


def with_page_facts(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column by the ``facts`` struct of each page (Arrow batches)."""
    keep = [f for f in pages.schema.fields if f.name != "html"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    ddl = (ddl + ", " if ddl else "") + "facts " + html_facts.FACTS_DDL
    return pages.mapInArrow(html_facts.facts_batches, ddl)


def good_page_facts(captures: DataFrame, url_filter: Column | None = None, snippet: bool = True,
                    spread: int | None = None, fields: list[str] | None = None) -> DataFrame:
    """Facts of each URL's latest good capture: ``url, fetched_at, snippet, facts``.

    Pages are parsed where they are read; only facts are shuffled to pick the
    latest capture (greatest ``fetched_at``, then the longer document).  The
    leading ``snippet`` of the document is carried only when asked for (item
    rows need it, listing pages do not).  Jobs that read few facts name them as
    ``fields``, and only these are shuffled.  A table stored as a few large row
    groups can first be ``spread`` over that many partitions.
    """
    good = captures.filter(is_ok(F.col("status"), F.col("html")))
    if url_filter is not None:
        good = good.filter(url_filter)
    if spread is not None:
        good = good.repartition(spread)
    head = (F.substring("html", 1, profile.SNIPPET_CHARS) if snippet else F.lit(None).cast("string"))
    parsed = with_page_facts(good.select(
        "url", "fetched_at", F.length("html").alias("html_len"), head.alias("snippet"), "html"))
    if fields is not None:
        parsed = parsed.withColumn("facts", F.struct(*[f"facts.{name}" for name in fields]))
    chosen = F.max_by(F.struct("fetched_at", "snippet", "facts"), F.struct("fetched_at", "html_len"))
    return (parsed.groupBy("url").agg(chosen.alias("p"))
            .select("url", "p.fetched_at", "p.snippet", "p.facts"))


def _first_title(titles: Column) -> Column:
    return F.coalesce(F.get(F.filter(titles, lambda t: F.length(t) >= MIN_TITLE), 0), F.lit(""))


def _first_price(texts: Column) -> Column:
    parsed = F.transform(texts, lambda t: decimal_text_to_double(F.replace(t, F.lit(","), F.lit(""))))
    return F.get(F.filter(parsed, lambda p: p.isNotNull()), 0)


def _contains_any(col: Column, needles: list[str]) -> Column:
    out = F.lit(False)
    for n in needles:
        out = out | col.contains(n)
    return out


def _kept_card(card: Column) -> Column:
    href = card["href"]
    return href.isNotNull() & ~_contains_any(href, DROPPED_CARD_LINKS)


def card_layout_cards(facts: DataFrame) -> DataFrame:
    """Cards of the first matching card layout of every page.

    ``url, layout, pos, href, permalink, title, price_mxn, currency`` where
    ``pos`` is the card's place among the layout's elements.  Cards with no
    marketplace link, or whose link goes to a store or an ad, are dropped; the
    permalink is the link without its fragment.
    """
    cards = facts.select("url", F.col("facts.layout").alias("layout"),
                         F.posexplode("facts.cards").alias("pos", "card"))
    return (cards.filter(_kept_card(F.col("card")))
            .select("url", "layout", "pos", F.col("card.href").alias("href"),
                    F.substring_index("card.href", "#", 1).alias("permalink"),
                    _first_title(F.col("card.titles")).alias("title"),
                    _first_price(F.col("card.prices")).alias("price_mxn"),
                    F.lit(profile.CURRENCY).alias("currency")))


def _product_links() -> Column:
    """Links to products in the main container: each href once, with a title."""
    links = F.transform(
        F.filter("facts.links", lambda l: l["href"].contains(profile.MARKET_HOST)),
        lambda l: F.struct(F.substring_index(l["href"], "#", 1).alias("href"),
                           F.coalesce(F.nullif(l["title"], F.lit("")), l["text"]).alias("title")))
    # Of equal keys a map keeps the last value, so the links enter it from last to first.
    by_href = F.map_from_entries(F.reverse(F.transform(links, lambda l, i: F.struct(
        l["href"], F.struct(i.alias("at"), l["href"].alias("href"), l["title"].alias("title"))))))
    first_per_href = F.array_sort(F.map_values(by_href))
    return F.filter(first_per_href, lambda l: ~_contains_any(l["href"], DROPPED_BARE_LINKS)
                    & (l["href"].contains("/p/") | l["href"].contains("/MLM"))
                    & (F.length(l["title"]) >= MIN_TITLE))


def card_count() -> Column:
    """How many cards a page has: layout cards, else bare-link cards."""
    layout = F.size(F.filter("facts.cards", _kept_card))
    return F.when(layout > 0, layout).otherwise(F.size(_product_links()))


def bare_link_cards(facts: DataFrame) -> DataFrame:
    """Cards built from product links of the main container on pages without layout cards.

    Links are cut at ``#`` and only the first link per href counts; store,
    seller and ad links are dropped and the href must name a catalog product
    or an item.  The title is the ``title`` attribute, else the link text, of
    at least three characters.  Such cards have no price.
    """
    return (facts.filter(~F.exists("facts.cards", _kept_card))
            .select("url", F.posexplode(_product_links()).alias("pos", "link"))
            .select("url", "pos", F.col("link.href").alias("permalink"), F.col("link.title").alias("title"),
                    F.lit(None).cast("double").alias("price_mxn"),
                    F.lit(profile.CURRENCY).alias("currency")))


def page_cards(facts: DataFrame) -> DataFrame:
    """Every card of every listing page: layout cards, else bare-link cards.

    ``url, pos, permalink, title, price_mxn, currency, from_links``.
    """
    layout = card_layout_cards(facts).select("url", "pos", "permalink", "title", "price_mxn", "currency",
                                             F.lit(False).alias("from_links"))
    bare = bare_link_cards(facts).withColumn("from_links", F.lit(True))
    return layout.unionByName(bare)


def next_url() -> Column:
    """The winning next-page href of a page, null when absent or empty."""
    return F.when(F.col("facts.next_found"), F.nullif(F.col("facts.next_href"), F.lit("")))


def next_links(facts: DataFrame) -> DataFrame:
    """``url, next_url`` of every page."""
    return facts.select("url", next_url().alias("next_url"))


def _seller_id(href: Column) -> Column:
    digits = F.when(href.contains("/tienda/"), F.regexp_extract(href, r"/tienda/([0-9]*)", 1)) \
        .otherwise(F.regexp_extract(href, r"_CustId_([0-9]*)", 1))
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def seller_ids() -> Column:
    """Distinct numeric sellers that a page links to (named stores and 0 dropped)."""
    return F.array_distinct(F.filter(F.transform("facts.seller_hrefs", _seller_id), lambda i: i.isNotNull() & (i != 0)))


def page_sellers(facts: DataFrame) -> DataFrame:
    """One row per page and seller that it links to."""
    return (facts.select("url", F.explode(seller_ids()).alias("seller_id"))
            .select("url", "seller_id",
                    F.concat(F.lit(STORE_URL_PREFIX), F.col("seller_id").cast("string")).alias("seller_url"),
                    F.col("url").alias("source_url")))


def jsonld_fields(jsonld: Column) -> tuple[Column, Column]:
    """(brand, images) read from a chosen JSON-LD block held as JSON text."""
    v = F.try_parse_json(jsonld)
    brand_v, image_v = field(v, "brand"), field(v, "image")
    name_v = F.try_variant_get(brand_v, "$.name", "variant")
    brand = (F.when(kind(brand_v) == "string", F.try_variant_get(brand_v, "$", "string"))
             .when((kind(brand_v) == "object") & (kind(name_v) == "string"),
                   F.try_variant_get(name_v, "$", "string")))
    members = F.try_variant_get(image_v, "$", "array<variant>")
    as_text = lambda x: F.when(kind(x) == "string", F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x))
    images = (F.when(jsonld.isNull(), F.lit(None).cast("array<string>"))
              .when(kind(image_v) == "string", F.array(F.try_variant_get(image_v, "$", "string")))
              .when(kind(image_v) == "array", F.transform(members, as_text))
              .otherwise(F.array().cast("array<string>")))
    return brand, images


def page_jsonld(facts: DataFrame) -> DataFrame:
    """``url, has_jsonld, jsonld, brand, images`` of detail pages."""
    brand, images = jsonld_fields(F.col("facts.jsonld"))
    return facts.select("url", F.col("facts.jsonld").isNotNull().alias("has_jsonld"),
                        F.col("facts.jsonld").alias("jsonld"), brand.alias("brand"), images.alias("images"))


def iso_utc(ts: Column) -> Column:
    """ISO text of a timestamp in whole seconds with ``Z`` (session time zone UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def page_items(facts: DataFrame) -> DataFrame:
    """Item rows of detail pages (18 item fields plus ``url``).

    Title is the first non-empty of the ``h1`` text, the ``title`` text and
    ``unknown``; the price is the first of three price selectors that parses;
    the seller is unknown, so an item needs enrichment exactly when its page
    has no JSON-LD.  The capture time is the page's ``fetched_at``.
    """
    f = F.col("facts")
    brand, images = jsonld_fields(f["jsonld"])
    title = F.coalesce(F.nullif(f["h1"], F.lit("")), F.nullif(f["head_title"], F.lit("")), F.lit("unknown"))
    items = facts.select(
        "url", F.col("url").alias("permalink"), title.alias("title"),
        _first_price(f["item_prices"]).alias("price_mxn"),
        F.lit(None).cast("bigint").alias("seller_id"), F.lit(profile.CURRENCY).alias("currency"),
        f["condition"].alias("condition"), brand.alias("brand"), images.alias("pictures"),
        F.when(f["jsonld"].isNotNull(), F.concat(F.lit('{"jsonld":'), f["jsonld"], F.lit("}")))
        .alias("attributes"),
        F.col("snippet").alias("raw_snippet"), iso_utc(F.col("fetched_at")).alias("captured_at_utc"),
        f["jsonld"].isNotNull().alias("has_jsonld"))
    items = add_listing_keys(items, "permalink")
    return items.select(
        "url", F.lit(profile.ITEM_SOURCE).alias("source"), "permalink", "title", "item_id", "product_id",
        "up_id", "channel_item_id", "id_source", (~F.col("has_jsonld")).alias("needs_enrichment"),
        "seller_id", "price_mxn", "currency", "condition", "brand", "pictures", "attributes",
        "raw_snippet", "captured_at_utc")


def fetch_health(captures: DataFrame) -> DataFrame:
    """Daily capture outcome counts per page kind."""
    st, html = F.col("status"), F.col("html")
    has_doc = html.isNotNull() & (F.length(html) > 0)
    return (captures.select(F.to_date("fetched_at").alias("day"), page_kind(F.col("url")).alias("kind"),
                            "url", (st == 200) & has_doc, (st == 200) & ~has_doc,
                            st.between(400, 499), st.between(500, 599))
            .toDF("day", "kind", "url", "is_ok", "is_empty", "is_client", "is_server")
            .groupBy("day", "kind")
            .agg(F.count(F.lit(1)).alias("captures"), F.count_if("is_ok").alias("ok"),
                 F.count_if("is_empty").alias("empty"), F.count_if("is_client").alias("client_error"),
                 F.count_if("is_server").alias("server_error"), F.count_distinct("url").alias("urls")))
