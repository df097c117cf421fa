"""Crawl jobs: requests to seeds, page walks, category and seller inventories,
the item frontier, enrichment, QA and the whole per-request run.

:class:`Crawl` builds the shared steps of one job once and keeps them in the
session's shared checkpoint folder.  A page is parsed when a walk reaches it or a
request chooses it, and with ``facts_root`` its facts are kept for later runs.  Categories and sellers
that many requests name are walked once for each page limit, and requests join
the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.operators import cards as card_ops
from tianguis.operators import crawl
from tianguis.operators import export as ex
from tianguis.operators import fx as fx_ops
from tianguis.operators import pages as pg
from tianguis.operators import sellers
from tianguis.operators.page_store import PageFacts
from tianguis.operators.sellers import STAT_COLUMNS, or_zero
from tianguis.plans.export import DEFAULT_RUN_TS, append_new_listings, open_store
from tianguis.session import configure, materialize, stored
from tianguis.sources import ndjson
from tianguis.sources.tables import read_table

ROUTE_SELLERS = "seller_path"
ROUTE_PERMALINKS = "permalink_fallback"
ROUTE_EMPTY = "empty"
ERROR_NO_INPUT = "no_input"
ENRICH_STAGE = "item_detail"
CATEGORY = ["seed", "max_pages"]
SELLER = ["seller_key", "max_pages"]


def _without_fragment(url: str) -> Column:
    """A fetch never sends the fragment, so urls that differ only in it name one page."""
    return F.substring_index(url, "#", 1)


def _of_kinds(keys: list[str], **parts: DataFrame) -> DataFrame:
    """Rows of several kinds in one table: ``keys``, ``kind`` and one struct column for each kind."""
    out = None
    for kind, rows in parts.items():
        fields = F.struct(*[c for c in rows.columns if c not in keys])
        part = rows.select(*keys, F.lit(kind).alias("kind"), fields.alias(kind))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def walk_pages(starts: DataFrame, facts: PageFacts, fallback: str | None = None) -> DataFrame:
    """Walk from ``starts``, each up to its ``max_pages``, parsing the pages on the way that have no facts yet."""
    starts = stored(starts, "starts")
    hops = max(starts.agg(F.max("max_pages")).first()[0] or 1, 1)
    crawl.read_pages(starts, facts, hops, "max_pages", fallback)
    facts.save()
    return crawl.walk(starts, pg.next_links(facts.read()), hops, "max_pages", fallback)


class Crawl:
    """Shared DataFrames of one crawl job over a folder of tables."""

    def __init__(self, spark: SparkSession, folder: str, max_sellers: int | None = None,
                 max_cards: int = profile.MAX_CARDS_PER_SELLER, captures: str = "site_captures",
                 requests: str = "site_requests", facts_root: str | None = None):
        if not isinstance(max_cards, int) or max_cards < 1:
            # The top cards of a seller are returned as one array per seller, so they are bounded.
            raise ValueError("max_cards must be a positive number of cards per seller")
        configure(spark)
        self.spark = spark
        self.folder = folder
        self.max_sellers = max_sellers
        self.max_cards = max_cards
        self.captures = read_table(spark, folder, captures)
        self.requests = read_table(spark, folder, requests)
        self.redirects = read_table(spark, folder, "redirects")
        self.seeds = crawl.request_seeds(self.requests)
        self.facts_root = facts_root
        self._facts: PageFacts | None = None
        self._steps: dict[str, DataFrame] = {}

    def _once(self, name, build):
        """Build a step once per job and store it: later steps and reports read the stored rows
        instead of recomputing walks and joins in every branch."""
        if name not in self._steps:
            self._steps[name] = materialize(build())
        return self._steps[name]

    @property
    def facts(self) -> PageFacts:
        """Facts of captured pages; only pages that a walk or a request asks for are parsed."""
        if self._facts is None:
            self._facts = PageFacts(self.captures, self.facts_root)
        return self._facts

    def _walk(self, starts: DataFrame, fallback: str | None = None) -> DataFrame:
        return walk_pages(starts, self.facts, fallback)

    # Categories -----------------------------------------------------------

    def request_categories(self) -> DataFrame:
        """The categories of every request, with its page limit."""
        return (self.seeds.filter("kind = 'category'").groupBy("request_id", "seed")
                .agg(F.min("position").alias("position"), F.max("max_pages_per_category").alias("max_pages")))

    def category_walks(self) -> DataFrame:
        """One row per page of every walk; a walk is a category and a page limit."""
        return self._once("category_walks", lambda: self._walk(
            self.request_categories().select(*CATEGORY).distinct().withColumn("url", F.col("seed"))))

    def category_cards(self) -> DataFrame:
        """Deduplicated, judged cards of every error-free category walk."""
        def build():
            pages = crawl.pages_read(self.category_walks(), CATEGORY).withColumnRenamed("hop", "page_no")
            raw = pages.join(pg.page_cards(self.facts.read()), "url").select(
                *CATEGORY, "page_no", "pos", "permalink", "title", "price_mxn",
                F.lit(None).cast("bigint").alias("seller_id"), "currency")
            return card_ops.judged_cards(raw, keys=tuple(CATEGORY))
        return self._once("category_cards", build)

    def category_sellers(self) -> DataFrame:
        """One row per error-free category walk and seller that its pages link."""
        def build():
            pages = crawl.pages_read(self.category_walks(), CATEGORY)
            return crawl.dedup_sellers(pages.join(pg.page_sellers(self.facts.read()), "url"), CATEGORY)
        return self._once("category_sellers", build)

    def category_totals(self) -> DataFrame:
        """Per category walk: pages read, error, card statistics and number of sellers."""
        def build():
            found = self.category_sellers().groupBy(*CATEGORY).agg(F.count("*").alias("sellers"))
            return (crawl.walk_status(self.category_walks(), CATEGORY)
                    .join(card_ops.card_stats(self.category_cards(), CATEGORY), CATEGORY, "left")
                    .join(found, CATEGORY, "left")
                    .select(*CATEGORY, "pages", "error", *[or_zero(c) for c in [*STAT_COLUMNS, "sellers"]]))
        return self._once("category_totals", build)

    def category_inventory(self) -> DataFrame:
        """Totals, valid cards and sellers of every category walk, as rows of three kinds."""
        cards = self.category_cards().filter("NOT filtered_out").select(
            *CATEGORY, "page_no", "pos", "permalink", "title", "price_mxn", "currency", "needs_enrichment")
        return _of_kinds(CATEGORY, totals=self.category_totals(), card=cards, seller=self.category_sellers())

    # Sellers --------------------------------------------------------------

    def seller_frontier(self) -> DataFrame:
        """Per request: seed sellers in request order, then discovered sellers by id; distinct; capped."""
        def build():
            seeds = (self.seeds.filter("kind = 'seller' AND seed IS NOT NULL")
                     .select("request_id", F.col("seed").cast("bigint").alias("seller_id"),
                             F.lit(0).alias("priority"), "position"))
            found = self.request_categories().join(self.category_sellers(), CATEGORY).select(
                "request_id", "seller_id", F.lit(1).alias("priority"), F.lit(None).cast("int").alias("position"))
            best = (seeds.unionByName(found).groupBy("request_id", "seller_id")
                    .agg(F.min(F.struct("priority", "position")).alias("o")))
            return crawl.ranked_cap(
                best.select("request_id", "seller_id", (F.col("o.priority") == 0).alias("is_seed"), "o.*"),
                ["request_id"], [F.col("priority"), F.col("position").asc_nulls_last(), F.col("seller_id")],
                self.max_sellers).select("request_id", "seller_id", "is_seed", "rank")
        return self._once("seller_frontier", build)

    def _limits(self) -> DataFrame:
        return self.seeds.groupBy("request_id").agg(F.max("max_pages_per_seller").alias("max_pages"),
                                                    F.max("max_items_total").alias("max_items"))

    def request_sellers(self) -> DataFrame:
        """The sellers of every request, with its page limit."""
        return self.seller_frontier().join(self._limits().drop("max_items"), "request_id") \
            .withColumn("seller_key", F.col("seller_id"))

    def seller_walks(self) -> DataFrame:
        """One row per page of every walk; a walk is a seller and a page limit."""
        def build():
            primary, fallback = crawl.seller_urls(F.col("seller_key"))
            return self._walk(self.request_sellers().select(*SELLER).distinct().select(
                *SELLER, primary.alias("url"), fallback.alias("fallback")), "fallback")
        return self._once("seller_walks", build)

    def seller_totals(self) -> DataFrame:
        """Per seller walk: pages, error, card statistics, trackers resolved, sample and top cards."""
        return self._once("seller_totals", lambda: sellers.seller_results(
            self.seller_walks(), SELLER, self.facts.read(), self.redirects, F.lit(self.max_cards)))

    def seller_inventory(self) -> DataFrame:
        """Per request and seller: pages, error, statistics, trackers, sample and top cards."""
        return self.request_sellers().join(self.seller_totals(), SELLER).drop(*SELLER)

    # Items ----------------------------------------------------------------

    def item_frontier(self) -> DataFrame:
        """Per request the URLs to enrich, their order and route; one ``empty`` row when none.

        Requests with sellers take one sample of each; the others take the cards of their
        categories.  ``max_items_total`` bounds both.
        """
        def build():
            limits = self._limits().drop("max_pages")
            samples = (self.seller_inventory().filter("sample_permalink IS NOT NULL")
                       .select("request_id", F.col("sample_permalink").alias("url"), F.lit(ROUTE_SELLERS).alias("route"),
                               F.struct(F.col("rank").alias("a"), F.lit(0).alias("b")).alias("o")))
            # A request never takes more cards of one category than it takes in all.
            ranked = crawl.ranked_cap(self.category_cards().filter("NOT filtered_out").select(
                *CATEGORY, "permalink", "page_no", "pos"), CATEGORY, [F.col("page_no"), F.col("pos")], None, "place")
            cards = (self.request_categories().join(self.seller_frontier(), "request_id", "left_anti")
                     .join(limits, "request_id").join(ranked, CATEGORY).filter("place <= max_items")
                     .select("request_id", F.col("permalink").alias("url"), F.lit(ROUTE_PERMALINKS).alias("route"),
                             F.struct(F.col("position").alias("a"), F.col("place").alias("b")).alias("o")))
            urls = samples.unionByName(cards).groupBy("request_id", "url", "route").agg(F.min("o").alias("o"))
            chosen = crawl.ranked_cap(urls.join(limits, "request_id"), ["request_id"], [F.col("o"), F.col("url")],
                                      F.col("max_items"), "order").select("request_id", "order", "url", "route")
            none = self.requests.select("request_id").distinct().join(chosen, "request_id", "left_anti")
            return chosen.unionByName(none.withColumn("route", F.lit(ROUTE_EMPTY)), allowMissingColumns=True)
        return self._once("item_frontier", build)

    def enrich_items(self) -> DataFrame:
        """Exactly one row per chosen URL: its item, or an error (and one ``no_input`` row per
        request with nothing to enrich)."""
        def build():
            frontier = self.item_frontier().withColumn("page", _without_fragment("url"))
            pages = stored(frontier.select(F.col("page").alias("url")).distinct(), "chosen-pages")
            self.facts.parse(pages)
            self.facts.save()
            chosen = self.facts.read().join(pages.toDF("page"), _without_fragment("url") == F.col("page"), "left_semi")
            items = pg.page_items(chosen).drop("permalink")
            fields = [c for c in items.columns if c != "url"]
            latest = items.groupBy(_without_fragment("url").alias("page")).agg(
                F.max_by(F.struct(*fields), F.struct("captured_at_utc", "url")).alias("item"))
            error = (F.when(F.col("route") == ROUTE_EMPTY, F.lit(ERROR_NO_INPUT))
                     .when(F.col("item").isNull(), F.lit(crawl.ERROR_FETCH_FAILED)))
            return frontier.join(latest, "page", "left").select(
                "request_id", "order", "route", F.col("url").alias("permalink"), "item.*", error.alias("error"),
                F.when(error.isNotNull(), F.lit(ENRICH_STAGE)).alias("stage"))
        return self._once("enrich_items", build)

    def enrichment_stats(self) -> DataFrame:
        """Per request: attempted, enriched and failed lookups (attempted is their sum)."""
        attempted = F.col("route") != ROUTE_EMPTY
        return self.enrich_items().groupBy("request_id").agg(
            F.count_if(attempted).alias("attempted"),
            F.count_if(attempted & F.col("error").isNull()).alias("enriched"),
            F.count_if(attempted & F.col("error").isNotNull()).alias("errors"),
            F.first("route").alias("route"))

    def retry_queue(self, max_attempts: int = 3) -> DataFrame:
        """Chosen pages without a good capture: attempts so far and whether another makes sense.

        A page that is gone (404, 410) or was tried ``max_attempts`` times is not worth another.
        """
        chosen = self.item_frontier().filter("url IS NOT NULL").groupBy("url").agg(
            F.count_distinct("request_id").alias("requests"))
        fetches = self.captures.select("url", "status", "fetched_at", F.sha1("html").alias("page"),
                                       pg.is_ok(F.col("status"), F.col("html")).alias("ok"))
        history = fetches.join(chosen, "url", "left_semi").distinct().groupBy("url").agg(
            F.count("*").alias("attempts"), F.max(F.struct("fetched_at", "status")).alias("last"), F.max("ok").alias("ok"))
        left = chosen.join(history, "url", "left").filter("ok IS NULL OR NOT ok") \
            .select("url", "requests", or_zero("attempts"), F.col("last.status").alias("last_status"),
                    F.col("last.fetched_at").alias("last_attempt"))
        gone = F.coalesce(F.col("last_status").isin(404, 410), F.lit(False))
        return left.withColumn("retry", ~gone & (F.col("attempts") < max_attempts))

    # Reports --------------------------------------------------------------

    def qa_report(self) -> DataFrame:
        """Per request: coverage and completeness counts, enrichment rate and a pass flag.

        "In plan" counts the request's own seeds; "scraped" counts walks without an error, those
        of sellers found on the way included.
        """
        sound = F.col("error").isNull()
        plan = self.seeds.groupBy("request_id").agg(
            F.count_distinct(F.when(F.col("kind") == "category", F.col("seed"))).alias("categories_total_in_plan"),
            F.count_distinct(F.when(F.col("kind") == "seller", F.col("seed"))).alias("sellers_total_in_plan"))
        categories = self.request_categories().join(self.category_totals(), CATEGORY).groupBy("request_id").agg(
            F.count_if(sound).alias("categories_total_scraped"), F.sum("valid").alias("items_found"),
            F.count_if(sound & (F.col("valid") == 0)).alias("categories_with_zero_items"),
            F.sum(F.col("valid") - F.col("ready")).alias("total_to_enrich"))
        walked = self.seller_inventory().groupBy("request_id").agg(F.count_if(sound).alias("sellers_total_scraped"))
        blank = lambda c: F.col(c).isNull() | (F.trim(c) == "")
        quality = self.enrich_items().filter(sound).groupBy("request_id").agg(
            F.count_if(blank("title") | (F.col("title") == "unknown")).alias("missing_titles"),
            F.count_if(F.col("item_id").isNull()).alias("missing_item_id"),
            F.count_if(blank("item_id") & blank("product_id") & blank("up_id") & blank("channel_item_id"))
            .alias("missing_identity"))
        found = self.enrichment_stats().select("request_id", F.col("enriched").alias("total_enriched"),
                                               F.col("errors").alias("enrichment_errors"))
        out = self.requests.select("request_id").distinct()
        for part in (plan, categories, walked, found, quality):
            out = out.join(part, "request_id", "left")
        out = out.select("request_id", *[or_zero(c) for c in out.columns if c != "request_id"])
        rate = F.try_divide(F.col("total_enriched").cast("double"), F.col("total_to_enrich").cast("double"))
        return out.withColumns({
            "enrichment_rate": F.when(rate.isNotNull(), F.format_string("%.2f%%", rate * 100)),
            "ok": (F.col("total_enriched") > 0) & (F.col("missing_identity") == 0)})

    def inventory_run(self, store_root: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
        """Report, items and newly stored listings of every request, as rows of three kinds.

        New listings are appended to the listing store at ``store_root``; a rerun adds nothing.
        Without it a new store is started from ``stored_listings``.  A listing that several
        requests chose is stored once, for one of them.
        """
        enriched = self.enrich_items()
        fields = [c for c in enriched.columns if c not in ("request_id", "order", "route", "error", "stage")]
        lines = materialize(enriched.filter("error IS NULL").select(
            "request_id", F.xxhash64("request_id", "order", "permalink").alias("seq"),
            F.to_json(F.struct(*fields)).alias("json")))
        gated = materialize(ex.gate_export(ndjson.object_items(lines.select("seq", "json")), ex.LISTING_FIELDS))
        rate = fx_ops.rate_on(read_table(self.spark, self.folder, "fx_rates"), run_ts[:10])
        store = open_store(self.spark, self.folder, store_root)
        listings, _ = append_new_listings(store, ex.to_sell_listings(gated.filter("skip_reason IS NULL"), rate, run_ts),
                                          run_ts, "inventory")
        requests = lines.select("request_id", "seq")
        exported = requests.join(gated.select("seq", "skip_reason"), "seq").join(
            listings.select("seq", F.lit(1).alias("new")), "seq", "left").groupBy("request_id").agg(
            F.count_if(F.col("skip_reason").isNull()).alias("exportable"),
            F.count_if(F.col("skip_reason").isNotNull()).alias("export_skipped"), F.count("new").alias("new_listings"))
        qa = self.qa_report()
        report = qa.join(exported, "request_id", "left").select(
            *qa.columns, *[or_zero(c) for c in ("exportable", "export_skipped", "new_listings")])
        return _of_kinds(["request_id"], report=report, item=enriched,
                         listing=requests.join(listings, "seq").drop("seq"))


def request_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Category and seller seed rows of every crawl request, with limits, or an error row."""
    configure(spark)
    return crawl.request_seeds(read_table(spark, folder, "scrape_requests"))


def seller_seed_urls(spark: SparkSession, folder: str, category: str = profile.DEFAULT_SELLER_CATEGORY) -> DataFrame:
    """Primary and store fallback listing URL of every seed seller."""
    configure(spark)
    return crawl.seller_seed_urls(read_table(spark, folder, "scrape_requests"), category)


def lookup_pages(spark: SparkSession, folder: str) -> DataFrame:
    """First good capture among each seed seller's primary and fallback URLs, else an error."""
    configure(spark)
    seeds = crawl.seed_sellers(read_table(spark, folder, "scrape_requests"))
    fetches = crawl.good_fetches(read_table(spark, folder, "captures"))
    return crawl.lookup_pages(crawl.seller_candidates(seeds), "seller_id", fetches)


def follow_pagination(spark: SparkSession, folder: str, max_pages: int = 3) -> DataFrame:
    """``seed, hop, url, ok`` of the next-link walk from every requested category URL."""
    configure(spark)
    requests = read_table(spark, folder, "scrape_requests")
    seeds = (requests.select(F.explode("category_urls").alias("seed"))
             .filter(F.col("seed").startswith("http")).distinct())
    starts = stored(seeds.select("seed", F.col("seed").alias("url")), "starts")
    pages = PageFacts(read_table(spark, folder, "captures"))
    crawl.read_pages(starts, pages, max_pages)
    walked = crawl.walk(starts, pg.next_links(pages.read()), max_pages)
    return walked.select("seed", "hop", "url", "ok")


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct card permalink with its landing URL when it is a resolvable click tracker."""
    configure(spark)
    urls = read_table(spark, folder, "raw_cards").select("permalink").distinct()
    return crawl.resolve_redirects(urls, read_table(spark, folder, "redirects"))


def dedup_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category walk and seller that its pages link; the latest page that links
    the seller supplies its source URL."""
    return Crawl(spark, folder).category_sellers()


def category_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, valid cards and sellers of every requested category, as rows of three kinds."""
    return Crawl(spark, folder).category_inventory()


def seller_frontier(spark: SparkSession, folder: str,
                    max_sellers: int | None = profile.MAX_SELLERS_TOTAL) -> DataFrame:
    """Per request: the first ``max_sellers`` sellers to walk, seeds first.

    The other jobs walk every seller of a request.
    """
    return Crawl(spark, folder, max_sellers=max_sellers).seller_frontier()


def seller_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per request and seller: statistics, sample permalink and top cards, or an error."""
    return Crawl(spark, folder).seller_inventory()


def item_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: the URLs to enrich with their order and route."""
    return Crawl(spark, folder).item_frontier()


def enrich_items(spark: SparkSession, folder: str) -> DataFrame:
    """One item or one error row per chosen URL."""
    return Crawl(spark, folder).enrich_items()


def enrichment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: attempted, enriched and failed detail lookups."""
    return Crawl(spark, folder).enrichment_stats()


def watch_sellers(spark: SparkSession, folder: str, facts_root: str | None = None) -> DataFrame:
    """Statistics, sample and first cards of every row of a watch list, walked by the row's own options.

    ``seller_starts`` gives each row a seller and, where they are not null, a start page, a category, a page
    limit and a card limit.  With ``facts_root`` the facts of pages are kept there for the next run.
    """
    configure(spark)
    starts = stored(sellers.seller_starts(read_table(spark, folder, "seller_starts")), "watch-list")
    facts = PageFacts(read_table(spark, folder, "start_captures"), facts_root)
    keys = ["start_id", "seller_key", "max_cards"]
    walks = materialize(walk_pages(starts, facts, "fallback"))
    results = sellers.seller_results(walks, keys, facts.read(), read_table(spark, folder, "redirects"), F.col("max_cards"))
    cards = F.transform("top_cards", lambda c: F.struct(c["permalink"].alias("permalink"), c["title"].alias("title"),
                                                        c["price_mxn"].alias("price_mxn")))
    return starts.join(results.drop("seller_key", "max_cards"), "start_id", "left").select(
        "start_id", F.col("seller_key").alias("seller_id"), F.col("url").alias("start_url"),
        F.coalesce("pages", F.lit(0)).cast("int").alias("pages"), "error", *[or_zero(c) for c in STAT_COLUMNS],
        F.coalesce("trackers_resolved", F.lit(0)).cast("bigint").alias("trackers"), "sample_permalink",
        F.coalesce(cards, F.array()).alias("cards"))


def retry_queue(spark: SparkSession, folder: str, max_attempts: int = 3) -> DataFrame:
    """Chosen detail pages that could not be read, and whether another try makes sense."""
    return Crawl(spark, folder).retry_queue(max_attempts)


def qa_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: coverage and completeness counts, enrichment rate and pass flag."""
    return Crawl(spark, folder).qa_report()


def inventory_run(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Report, items and newly stored listings of every request; the listings are appended to
    the store at ``store_root``."""
    return Crawl(spark, folder).inventory_run(store_root)


_LIMITS_SQL = """coalesce(limits.max_pages_per_category, 3) AS max_pages_per_category,
       coalesce(limits.max_sellers_per_category, 50) AS max_sellers_per_category,
       coalesce(limits.max_pages_per_seller, 5) AS max_pages_per_seller,
       coalesce(limits.max_items_total, 300) AS max_items_total"""

REQUEST_SEEDS_SQL = f"""
WITH r AS (
  SELECT request_id, coalesce(category_urls, []) AS cats, coalesce(seed_seller_ids, []) AS sellers,
         {_LIMITS_SQL}
  FROM scrape_requests),
c AS (SELECT request_id, unnest(cats) AS u, generate_subscripts(cats, 1) - 1 AS i, * EXCLUDE (request_id)
      FROM r),
s AS (SELECT request_id, unnest(sellers) AS sid, generate_subscripts(sellers, 1) - 1 AS i,
             * EXCLUDE (request_id) FROM r)
SELECT request_id, CASE WHEN regexp_matches(u, '^https?://') THEN 'category' ELSE 'error' END AS kind,
       u AS seed, CAST(i AS INT) AS position, max_pages_per_category, max_sellers_per_category,
       max_pages_per_seller, max_items_total,
       CASE WHEN regexp_matches(u, '^https?://') THEN NULL ELSE 'invalid_url' END AS error
FROM c
UNION ALL
SELECT request_id, 'seller', CAST(sid AS VARCHAR), CAST(i AS INT), max_pages_per_category,
       max_sellers_per_category, max_pages_per_seller, max_items_total, NULL
FROM s
UNION ALL
SELECT request_id, 'error', NULL, NULL, max_pages_per_category, max_sellers_per_category,
       max_pages_per_seller, max_items_total, 'no_seeds'
FROM r WHERE len(cats) + len(sellers) = 0
"""

SELLER_SEED_URLS_SQL = """
SELECT DISTINCT sid AS seller_id,
       'https://listado.mercadolibre.com.mx/_CustId_' || sid || '_PrCategId_AD' AS primary_url,
       'https://listado.mercadolibre.com.mx/tienda/' || sid AS fallback_url
FROM (SELECT unnest(seed_seller_ids) AS sid FROM scrape_requests) WHERE sid IS NOT NULL
"""

LOOKUP_PAGES_SQL = """
WITH s AS (SELECT DISTINCT sid AS seller_id FROM (SELECT unnest(seed_seller_ids) AS sid FROM scrape_requests)
           WHERE sid IS NOT NULL),
cand AS (SELECT seller_id, 0 AS pr, 'https://listado.mercadolibre.com.mx/_CustId_' || seller_id || '_PrCategId_AD' AS url
         FROM s
         UNION ALL
         SELECT seller_id, 1, 'https://listado.mercadolibre.com.mx/tienda/' || seller_id FROM s),
good AS (SELECT url, max(fetched_at) AS fetched_at FROM captures
         WHERE status = 200 AND html IS NOT NULL GROUP BY url),
hit AS (SELECT c.seller_id, c.pr, c.url, g.fetched_at FROM cand c JOIN good g USING (url)),
best AS (SELECT seller_id, arg_min(url, pr) AS page_url, arg_min(fetched_at, pr) AS fetched_at
         FROM hit GROUP BY seller_id)
SELECT s.seller_id, b.page_url, b.fetched_at, CASE WHEN b.page_url IS NULL THEN 'fetch_failed' END AS error
FROM s LEFT JOIN best b USING (seller_id)
"""

RESOLVE_REDIRECTS_SQL = """
WITH p AS (SELECT DISTINCT permalink FROM raw_cards),
r AS (SELECT url, min(final_url) AS final_url FROM redirects WHERE final_url IS NOT NULL GROUP BY url)
SELECT p.permalink,
       contains(lower(p.permalink), 'click') AND contains(lower(p.permalink), 'mercadolibre') AS is_tracker,
       r.final_url IS NOT NULL AND contains(lower(p.permalink), 'click')
         AND contains(lower(p.permalink), 'mercadolibre') AS resolved,
       CASE WHEN contains(lower(p.permalink), 'click') AND contains(lower(p.permalink), 'mercadolibre')
            THEN coalesce(r.final_url, p.permalink) ELSE p.permalink END AS resolved_url
FROM p LEFT JOIN r ON r.url = p.permalink
"""
