"""Crawl planning and page walks over captured pages.

A crawl request names category URLs and seed sellers.  Fetching a page is a
lookup in the page table.  Next-page links of all seeds are followed at once, over
links that double in length from join to join, so a crawl of a million seeds with
chains of 5,000 pages takes 13 rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.operators import pages as pg
from tianguis.operators.page_store import PageFacts
from tianguis.session import stored

# Chains of up to so many pages are followed in one plan; each further doubling is stored.
HOPS_AT_ONCE = 8
# Hops after which a crawl parses all listing pages that are left instead of the next ones only.
HOPS_ON_DEMAND = 3
LIMIT_FIELDS = list(profile.DEFAULT_LIMITS)
ERROR_NO_SEEDS = "no_seeds"
ERROR_INVALID_URL = "invalid_url"
ERROR_FETCH_FAILED = "fetch_failed"


def request_limits(limits: Column) -> list[Column]:
    """The four limits of a request; a null field or a null struct takes its default."""
    return [F.coalesce(limits[name], F.lit(default)).alias(name)
            for name, default in profile.DEFAULT_LIMITS.items()]


def request_seeds(requests: DataFrame) -> DataFrame:
    """One row per category URL and per seed seller of every request, or one error row.

    Built inside each request row (no shuffle): both seed arrays are turned
    into structs and exploded once.
    """
    seed_t = "struct<kind: string, seed: string, position: int, error: string>"
    cats = F.transform(F.coalesce("category_urls", F.array().cast("array<string>")), lambda u, i: F.struct(
        F.when(u.rlike("^https?://"), F.lit("category")).otherwise(F.lit("error")).alias("kind"),
        u.alias("seed"), i.alias("position"),
        F.when(~u.rlike("^https?://") | u.isNull(), F.lit(ERROR_INVALID_URL)).alias("error")))
    sellers = F.transform(F.coalesce("seed_seller_ids", F.array().cast("array<bigint>")), lambda s, i: F.struct(
        F.lit("seller").alias("kind"), s.cast("string").alias("seed"), i.alias("position"),
        F.lit(None).cast("string").alias("error")))
    both = F.concat(cats.cast(f"array<{seed_t}>"), sellers.cast(f"array<{seed_t}>"))
    none = F.array(F.struct(F.lit("error").alias("kind"), F.lit(None).cast("string").alias("seed"),
                            F.lit(None).cast("int").alias("position"),
                            F.lit(ERROR_NO_SEEDS).alias("error")))
    rows = F.when(F.size(both) == 0, none).otherwise(both)
    return (requests.select("request_id", *request_limits(F.col("limits")), F.explode(rows).alias("s"))
            .select("request_id", "s.kind", "s.seed", "s.position", *LIMIT_FIELDS, "s.error"))


def seller_urls(seller_id: Column, category: Column | str = profile.DEFAULT_SELLER_CATEGORY) -> tuple[Column, Column]:
    """(primary, fallback) listing URLs of a seller."""
    category = F.lit(category) if isinstance(category, str) else category
    sid = seller_id.cast("string")
    primary = F.concat(F.lit(profile.LISTING_BASE + "/_CustId_"), sid, F.lit("_PrCategId_"), category)
    fallback = F.concat(F.lit(profile.LISTING_BASE + "/tienda/"), sid)
    return primary, fallback


def explicit_seller_fallback(url: Column, seller_id: Column) -> Column:
    """Fallback of a seller given by an explicit listing URL: the site store page, unless
    the URL already is a store page."""
    return F.when(~url.contains("/tienda/"), F.concat(
        F.lit(profile.SITE_BASE + "/tienda/"), seller_id.cast("string")))


def seed_sellers(requests: DataFrame) -> DataFrame:
    """Distinct non-null seed seller ids over all requests."""
    return (requests.select(F.explode("seed_seller_ids").alias("seller_id"))
            .filter(F.col("seller_id").isNotNull()).distinct())


def seller_seed_urls(requests: DataFrame, category: str = profile.DEFAULT_SELLER_CATEGORY) -> DataFrame:
    primary, fallback = seller_urls(F.col("seller_id"), category)
    return seed_sellers(requests).select("seller_id", primary.alias("primary_url"),
                                         fallback.alias("fallback_url"))


def good_fetches(captures: DataFrame) -> DataFrame:
    """``url, fetched_at`` of the latest good capture of every URL that has one."""
    return (captures.filter((F.col("status") == 200) & F.col("html").isNotNull())
            .groupBy("url").agg(F.max("fetched_at").alias("fetched_at")))


def lookup_pages(candidates: DataFrame, key: str, fetches: DataFrame) -> DataFrame:
    """First good page among ordered candidate URLs per ``key``, else ``fetch_failed``.

    ``candidates`` has ``key``, ``priority`` and ``url``; ``fetches`` is
    :func:`good_fetches`.  The candidates are joined to the page table and the
    lowest priority hit wins per key.
    """
    hits = candidates.join(fetches, "url", "left")
    best = F.min_by(F.struct(F.col("url").alias("page_url"), "fetched_at"),
                    F.when(F.col("fetched_at").isNotNull(), F.col("priority")))
    return (hits.groupBy(key).agg(best.alias("b"), F.count("fetched_at").alias("_hits"))
            .select(key, F.when(F.col("_hits") > 0, F.col("b.page_url")).alias("page_url"),
                    F.when(F.col("_hits") > 0, F.col("b.fetched_at")).alias("fetched_at"),
                    F.when(F.col("_hits") == 0, F.lit(ERROR_FETCH_FAILED)).alias("error")))


def seller_candidates(sellers: DataFrame, category: str = profile.DEFAULT_SELLER_CATEGORY) -> DataFrame:
    primary, fallback = seller_urls(F.col("seller_id"), category)
    return sellers.select("seller_id", F.posexplode(F.array(primary, fallback)).alias("priority", "url"))


def read_pages(starts: DataFrame, pages: PageFacts, most: int, cap: str | None = None, fallback: str | None = None) -> None:
    """Parse the pages that walks from ``starts`` read, hop by hop, and no others.

    Each hop asks for the pages that all walks have reached at once.  Walks that go on after
    ``HOPS_ON_DEMAND`` hops would need as many more passes, so then all listing pages are parsed in one.
    """
    if pages.has_listings:
        return
    last = F.least(F.lit(most), F.col(cap)) if cap else F.lit(most)
    spare = F.col(fallback) if fallback else F.lit(None).cast("string")
    reached = stored(starts.groupBy("url", spare.alias("spare")).agg(F.max(last).alias("left")), "reached")
    seen = reached
    for _ in range(HOPS_ON_DEMAND):
        pages.parse(reached)
        links = pg.next_links(pages.read()).withColumn("read", F.lit(True))
        ahead = reached.join(links, "url", "left")
        ahead = ahead.select(F.when(F.col("read"), F.col("next_url")).when(F.col("spare") != F.col("url"), F.col("spare")).alias("url"),
                             "spare", (F.col("left") - F.coalesce(F.col("read").cast("int"), F.lit(0))).alias("left")) \
            .filter("url is not null and left > 0").groupBy("url", "spare").agg(F.max("left").alias("left"))
        before = seen.groupBy(F.col("url").alias("u"), F.col("spare").alias("s")).agg(F.max("left").alias("most"))
        known = (F.col("url") == F.col("u")) & F.col("spare").eqNullSafe(F.col("s")) & (F.col("left") <= F.col("most"))
        reached = stored(ahead.join(before, known, "left_anti"), "reached")
        if reached.isEmpty():
            return
        seen = seen.unionByName(reached)
    pages.parse_listings()


def _chains(heads: DataFrame, links: DataFrame, longest: int) -> DataFrame:
    """``head, at, url``: the pages that follow each ``head``, itself at 0, up to its own ``most`` pages.

    ``links`` is ``url, next_url``.  After a round that follows links of twice the length, chains are twice
    as long, so their number grows with the logarithm of the longest chain.
    """
    rows = heads.select("head", "most", F.lit(0).alias("at"), F.col("head").alias("url"))
    jump = links.filter("next_url is not null").select(F.col("url").alias("from"), F.col("next_url").alias("to"))
    reach = 1
    while reach < longest:
        more = rows.filter(F.col("at") + reach < F.col("most")).join(jump, F.col("url") == F.col("from")) \
            .select("head", "most", (F.col("at") + reach).alias("at"), F.col("to").alias("url"))
        if reach >= HOPS_AT_ONCE:
            more = stored(more, "chains")
            if more.isEmpty():
                break
        rows = rows.unionByName(more)
        reach *= 2
        if reach < longest:
            jump = jump.join(jump.toDF("to", "then"), "to").select("from", F.col("then").alias("to"))
            if reach >= HOPS_AT_ONCE:
                jump = stored(jump, "jumps")
    return rows.drop("most")


def walk(starts: DataFrame, nodes: DataFrame, max_hops: int, cap: str | None = None,
         fallback: str | None = None) -> DataFrame:
    """Follow next links from every start row.

    ``starts`` holds key columns (kept), ``url`` and optionally a per-row page
    cap column ``cap`` and a ``fallback`` URL tried when a hop's page is not
    good.  ``nodes`` is ``url, next_url`` for every good page.  Returns one
    row per (walk, hop): ``hop`` (from 1), ``url`` requested, ``page_url``
    actually read (null when the hop failed) and ``ok``.  A failed hop ends its
    walk; a cycle repeats until the cap.

    Walks with the same start share one chain of pages.  Where a chain breaks off at a missing page,
    the walk goes on with the chain of its fallback, and starts that one again wherever it breaks off.
    """
    keys = [c for c in starts.columns if c != "url"]
    last = F.least(F.lit(max_hops), F.col(cap)) if cap is not None else F.lit(max_hops)
    walks = starts.select(F.struct(*keys).alias("walk"), F.col("url").alias("head"), last.alias("last"),
                          (F.col(fallback) if fallback else F.lit(None).cast("string")).alias("spare"))
    heads = walks.select("head", "last").unionByName(walks.select(F.col("spare").alias("head"), "last").filter("head is not null"))
    nodes = stored(nodes, "links")
    chains = _chains(heads.groupBy("head").agg(F.max("last").alias("most")), nodes, max_hops) \
        .join(nodes.select("url", F.lit(True).alias("ok")), "url", "left").select("head", "at", "url", F.coalesce("ok", F.lit(False)).alias("ok"))
    chains = stored(chains, "chains")

    steps = walks.join(chains, "head").filter("at < last")
    out = lambda rows: rows.select("walk.*", F.col("hop").cast("int").alias("hop"), "url", "page_url", F.col("page_url").isNotNull().alias("ok"))
    own = steps.withColumn("hop", F.col("at") + 1).withColumn("page_url", F.when(F.col("ok"), F.col("url")))
    if fallback is None:
        return out(own)
    # A fallback chain that breaks off after ``length`` good pages, at ``end``, is read again from its start.
    breaks = chains.filter("not ok").select(F.col("head").alias("spare"), F.col("at").alias("length"), F.col("url").alias("end"))
    broken = own.filter("not ok").select("walk", "last", "spare", F.col("hop").alias("from"), F.col("url").alias("lost")) \
        .join(breaks, "spare", "left")
    pages = chains.filter("ok").select(F.col("head").alias("spare"), "at", F.col("url").alias("page_url"))
    again = F.when(F.col("length").isNull(), F.array(F.col("from") + F.col("at"))) \
        .otherwise(F.sequence(F.col("from") + F.col("at"), F.greatest("last", F.col("from") + F.col("at")), F.col("length")))
    spare = broken.join(pages, "spare").filter(F.col("from") + F.col("at") <= F.col("last")).withColumn("hop", F.explode(again)) \
        .withColumn("url", F.when(F.col("hop") == F.col("from"), F.col("lost")).when(F.col("at") == 0, F.col("end"))
                    .otherwise(F.col("page_url")))
    lost = own.filter("not ok").join(pages.filter("at = 0").select("spare"), "spare", "left_anti")
    return out(own.filter("ok")).unionByName(out(lost)).unionByName(out(spare))


def walk_status(walks: DataFrame, keys: list[str]) -> DataFrame:
    """Pages read by each walk, and its error if a page could not be read."""
    return walks.groupBy(*keys).agg(
        F.count_if("ok").alias("pages"), F.when(F.count_if(~F.col("ok")) > 0, F.lit(ERROR_FETCH_FAILED)).alias("error"))


def pages_read(walks: DataFrame, keys: list[str]) -> DataFrame:
    """The pages of walks without an error."""
    sound = walk_status(walks, keys).filter("error IS NULL")
    return walks.join(sound, keys, "left_semi").select(*keys, "hop", F.col("page_url").alias("url"))


def resolve_redirects(urls: DataFrame, redirects: DataFrame, url: str = "permalink") -> DataFrame:
    """Add ``is_tracker``, ``resolved`` and ``resolved_url`` to rows with a URL column.

    A tracker is a URL containing both ``click`` and ``mercadolibre`` in any
    case; it resolves to the smallest non-null landing URL recorded for it.
    Only tracker URLs are joined to the redirect table.
    """
    landing = (redirects.filter(F.col("final_url").isNotNull())
               .groupBy(F.col("url").alias("_r_url")).agg(F.min("final_url").alias("_r_final")))
    low = F.lower(F.col(url))
    marked = urls.withColumn("is_tracker", low.contains("click") & low.contains("mercadolibre"))
    joined = marked.join(landing, (F.col(url) == F.col("_r_url")) & F.col("is_tracker"), "left")
    return joined.select(*urls.columns, "is_tracker",
                         F.col("_r_final").isNotNull().alias("resolved"),
                         F.coalesce("_r_final", F.col(url)).alias("resolved_url"))


def dedup_sellers(sellers: DataFrame, group: str | list[str] = "seed") -> DataFrame:
    """One row per (group, seller): the page of the latest hop supplies ``source_url``."""
    group = [group] if isinstance(group, str) else group
    return (sellers.groupBy(*group, "seller_id")
            .agg(F.max_by("source_url", "hop").alias("source_url"), F.min("hop").alias("first_hop"))
            .select(*group, "seller_id",
                    F.concat(F.lit(profile.LISTING_BASE + "/tienda/"), F.col("seller_id").cast("string"))
                    .alias("seller_url"), "source_url", "first_hop"))


def ranked_cap(df: DataFrame, group: list[str], order: list[Column], cap: Column | int | None,
               rank: str = "rank") -> DataFrame:
    """Rank rows inside each group by ``order`` and keep those within ``cap``.

    The filter on ``row_number`` lets Spark keep only the first rows of each
    group on the map side, so a giant group is cut before its shuffle.
    """
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    if cap is None:
        return ranked
    cap_col = cap if isinstance(cap, Column) else F.lit(cap)
    return ranked.filter(cap_col.isNull() | (F.col(rank) <= cap_col))
