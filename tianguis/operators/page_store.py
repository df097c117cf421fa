"""Facts of captured pages, parsed when a job first asks for them and kept for later runs.

A page is known by its URL, and its newest good capture counts.  Facts are kept with the time and
length of the capture that they come from, so a page is parsed again only after a newer capture of
it has arrived, however late or in whatever order captures come in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tianguis import profile
from tianguis.functions import html_facts
from tianguis.operators import pages as pg
from tianguis.session import stored
from tianguis.sources.store import GrowingTable

CAPTURE = ["url", "fetched_at", "html_len"]
BROADCAST_PAGES = 200_000  # pages whose URLs, times and lengths are sent to every executor at most


def newest_facts(facts: DataFrame) -> DataFrame:
    """The facts of each URL's newest capture."""
    rest = [c for c in facts.columns if c != "url"]
    return facts.groupBy("url").agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "html_len")).alias("f")).select("url", "f.*")


class PageFacts:
    """Facts of the pages of ``captures``; with ``root`` they are kept there between runs."""

    def __init__(self, captures: DataFrame, root: str | None = None):
        spark = captures.sparkSession
        self.good = captures.filter(pg.is_ok(F.col("status"), F.col("html"))).withColumn("html_len", F.length("html"))
        self.newest = stored(self.good.groupBy("url").agg(F.max(F.struct("fetched_at", "html_len")).alias("c")).select("url", "c.*"),
                             "captures")
        schema = T.StructType.fromDDL("url STRING, fetched_at TIMESTAMP, html_len INT, snippet STRING, facts " + html_facts.FACTS_DDL)
        self.table = GrowingTable(spark, root, schema, newest_facts) if root else None
        self.known = self.table.read().join(self.newest, CAPTURE, "left_semi") if root else spark.createDataFrame([], schema)
        self.fresh: list[DataFrame] = []
        self.has_listings = False

    def read(self) -> DataFrame:
        """``url, fetched_at, html_len, snippet, facts`` of every page parsed so far, as its newest capture has it."""
        facts = self.known
        for part in self.fresh:
            facts = facts.unionByName(part)
        return facts

    def parse(self, urls: DataFrame | None = None) -> None:
        """Parse the pages that have no facts yet, or those of them that the stored table ``urls`` names.

        A fetch never sends the fragment of a URL, so URLs that differ only in it name one page.
        """
        missing = self.newest.join(self.read().select(*CAPTURE), CAPTURE, "left_anti")
        if urls is None:
            many = True
        else:
            page = lambda url: F.substring_index(url, "#", 1)
            many = urls.count() > BROADCAST_PAGES
            missing = missing.join(urls.select(page("url").alias("page")), page("url") == F.col("page"), "left_semi")
        # Few pages are sent to the documents; for many, both are shuffled.
        chosen = self.good.join(missing if many else F.broadcast(missing), CAPTURE, "left_semi").select(
            *CAPTURE, F.when(pg.is_detail_url(F.col("url")), F.substring("html", 1, profile.SNIPPET_CHARS)).alias("snippet"), "html")
        self.fresh.append(stored(pg.with_page_facts(chosen).dropDuplicates(["url"]), "page-facts"))

    def parse_listings(self) -> None:
        """Parse every page that is not an item's own page."""
        if not self.has_listings:
            self.parse(stored(self.newest.filter(~pg.is_detail_url(F.col("url"))).select("url"), "listing-pages"))
            self.has_listings = True

    def save(self) -> int:
        """Keep the facts that were parsed since the last call, and join them into one table.

        Returns how many pages were parsed since then.
        """
        if not self.fresh:
            return 0
        new = self.fresh[0]
        for part in self.fresh[1:]:
            new = new.unionByName(part)
        count = new.count()
        if count:
            if self.table:
                self.table.append(new, f"facts-{uuid.uuid4().hex}")
            self.known = stored(self.read(), "page-facts")
        self.fresh = []
        return count


def page_summary(facts: DataFrame) -> DataFrame:
    """``url, kind, fetched_at, cards, sellers, next_url, has_jsonld`` of every page.

    Detail pages have no cards, sellers and next page, and only they tell whether they hold JSON-LD.
    """
    rows = facts.select("url", pg.page_kind(F.col("url")).alias("kind"), "fetched_at", "facts")
    listing = F.col("kind") != "detail"
    return rows.select(
        "url", "kind", "fetched_at", F.when(listing, pg.card_count()).cast("long").alias("cards"),
        F.when(listing, F.size(pg.seller_ids())).cast("long").alias("sellers"),
        F.when(listing, pg.next_url()).alias("next_url"), F.when(~listing, F.col("facts.jsonld").isNotNull()).alias("has_jsonld"))
