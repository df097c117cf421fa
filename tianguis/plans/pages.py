"""Extraction jobs over the ``captures`` page table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.operators import pages as pg
from tianguis.operators.page_store import PageFacts, page_summary
from tianguis.session import configure, new_work_dir
from tianguis.sources.tables import read_table


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "captures")


def page_facts(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    """Facts of the latest good capture of every URL: all of them, or only ``fields``."""
    return pg.good_page_facts(_captures(spark, folder), snippet=False, fields=fields)


def listing_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the latest good capture of every listing page (category or seller)."""
    return pg.good_page_facts(_captures(spark, folder), pg.page_kind(F.col("url")) != "detail", snippet=False)


def detail_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the latest good capture of every item detail page."""
    return pg.good_page_facts(_captures(spark, folder), pg.is_detail_url(F.col("url")))


def latest_captures(spark: SparkSession, folder: str, pages_path: str | None = None) -> DataFrame:
    """One row per URL: its latest good capture, else its latest capture, with the count.

    The chosen captures are written with their ``html`` to ``pages_path``, for later jobs; by
    default that is a new folder beside the session's checkpoints.
    """
    chosen = pg.latest_captures(_captures(spark, folder), keep_html=True)
    path = pages_path or new_work_dir(spark, "pages")
    chosen.write.parquet(path)
    return spark.read.schema(chosen.schema).parquet(path).drop("html")


def kept_page_facts(spark: SparkSession, folder: str, facts_root: str | None = None) -> DataFrame:
    """Kind, cards, sellers, next page and JSON-LD of every captured page.

    The facts are kept as a table at ``facts_root``, and a further run parses only pages that were captured
    since the last one.  Without it they go to a new folder beside the session's checkpoints.
    """
    facts = PageFacts(_captures(spark, folder), facts_root or new_work_dir(spark, "page-facts"))
    facts.parse()
    facts.save()
    return page_summary(facts.read())


def index_captures(spark: SparkSession, folder: str, path: str) -> None:
    """Write ``captures`` to ``path`` so that a lookup of a few URLs reads few of its row groups."""
    pg.write_by_url(_captures(spark, folder), path)


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily capture outcome counts per page kind."""
    return pg.fetch_health(_captures(spark, folder))


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product card of every listing page, over the three card layouts."""
    return pg.card_layout_cards(listing_facts(spark, folder)).select(
        "url", "pos", "layout", "permalink", "title", "price_mxn", "currency")


def card_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen title of every layout card."""
    return pg.card_layout_cards(listing_facts(spark, folder)).select("url", "pos", "title")


def card_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen price of every layout card."""
    return pg.card_layout_cards(listing_facts(spark, folder)).select("url", "pos", "price_mxn")


def extract_link_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards from bare product links on listing pages where no layout card survived."""
    return pg.bare_link_cards(listing_facts(spark, folder))


def extract_next_links(spark: SparkSession, folder: str) -> DataFrame:
    """``url, next_url`` of every good page; most detail pages have no next page."""
    return pg.next_links(page_facts(spark, folder))


def extract_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct numeric sellers linked from every good page."""
    return pg.page_sellers(page_facts(spark, folder, ["seller_hrefs"]))


def extract_jsonld(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-LD block, brand and images of every good detail page."""
    return pg.page_jsonld(detail_facts(spark, folder))


def extract_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows of every good detail page."""
    return pg.page_items(detail_facts(spark, folder))


LATEST_CAPTURES_SQL = """
WITH c AS (
  SELECT *, status = 200 AND html IS NOT NULL AS ok,
         count(*) OVER (PARTITION BY url) AS n_captures,
         row_number() OVER (PARTITION BY url ORDER BY (status = 200 AND html IS NOT NULL) DESC,
                            fetched_at DESC, status DESC, coalesce(length(html), -1) DESC) AS rn
  FROM captures)
SELECT url, status, fetched_at, ok, n_captures FROM c WHERE rn = 1
"""

FETCH_HEALTH_SQL = """
SELECT CAST(fetched_at AS DATE) AS day,
       CASE WHEN contains(url, '_CustId_') OR contains(url, '/tienda/') THEN 'seller'
            WHEN starts_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), 'listado.')
            THEN 'category' ELSE 'detail' END AS kind,
       count(*) AS captures,
       count(*) FILTER (WHERE status = 200 AND length(html) > 0) AS ok,
       count(*) FILTER (WHERE status = 200 AND coalesce(length(html), 0) = 0) AS empty,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_error,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error,
       count(DISTINCT url) AS urls
FROM captures GROUP BY ALL
"""
