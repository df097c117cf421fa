"""Which pages are parsed, what is kept of them, and walks over kept links.  All sites are made up."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tests.test_crawl_run import CAT, CAT2, LIMITS, L, T0, li, page
from tianguis import schemas
from tianguis.operators import crawl as crawl_ops
from tianguis.operators import pages as pg
from tianguis.operators.page_store import PageFacts, page_summary
from tianguis.plans import crawl, pages


def write(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture
def chain_site(spark, scratch_dir):
    """Two categories of six pages each; one request reads two pages of the first."""
    captures = [(f"{seed}{n}", page([li(f"https://www.mercadolibre.com.mx/MLM-10000000{n}-x", f"Taza {n}", "10")],
                                    f'<a rel="next" href="{seed}{n + 1}">next</a>'), 200, T0) for seed in (CAT, CAT2) for n in range(6)]
    return write(spark, tempfile.mkdtemp(dir=scratch_dir), site_captures=captures, redirects=[],
                 site_requests=[(1, "MX", "MLM", [f"{CAT}0"], [], LIMITS, None)])


def test_a_crawl_parses_only_the_pages_it_reads(spark, chain_site, scratch_dir):
    root = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "facts")
    for _ in range(2):
        run = crawl.Crawl(spark, chain_site, facts_root=root)
        assert [r["totals"]["pages"] for r in run.category_inventory().filter("kind = 'totals'").collect()] == [2]
        # The second run finds the facts of the first and adds none.
        assert {r["url"] for r in run.facts.table.read().collect()} == {f"{CAT}0", f"{CAT}1"}
        assert run.facts.table.read().count() == 2


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_facts_do_not_depend_on_the_order_of_arrival(spark, request, scratch_dir, which):
    captures = spark.read.schema(schemas.CAPTURES).parquet(f"{request.getfixturevalue(which)}/captures.parquet")
    root = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "facts")
    part = F.pmod(F.xxhash64("url", "fetched_at", "status"), F.lit(3))
    parsed = []
    for seen in ([2], [0, 2], [0, 1, 2], [0, 1, 2]):
        facts = PageFacts(captures.filter(part.isin(seen)), root)
        facts.parse()
        parsed.append(facts.save())
    once = PageFacts(captures)
    once.parse()
    assert spark_rows(page_summary(facts.read())) == spark_rows(page_summary(once.read()))
    assert parsed[-1] == 0 and all(parsed[:3])


def test_page_summary_counts_what_the_page_jobs_return(spark, odd):
    rows = {r["url"]: r for r in pages.kept_page_facts(spark, odd).collect()}
    good = pages.latest_captures(spark, odd).filter("ok")
    assert len(rows) == good.count()
    count = lambda df: {r["url"]: r["count"] for r in df.groupBy("url").count().collect()}
    cards = count(pages.extract_link_cards(spark, odd)) | count(pages.extract_cards(spark, odd))
    sellers, links = count(pages.extract_sellers(spark, odd)), {r["url"]: r["next_url"] for r in pages.extract_next_links(spark, odd).collect()}
    for url, r in rows.items():
        if r["kind"] == "detail":
            assert (r["cards"], r["sellers"], r["next_url"]) == (None, None, None) and r["has_jsonld"] is not None
        else:
            assert (r["cards"], r["sellers"], r["next_url"], r["has_jsonld"]) == (cards.get(url, 0), sellers.get(url, 0), links[url], None)


def plain_walk(url, spare, last, links):
    """The same walk, one page after the other."""
    out = []
    while url is not None and len(out) < last:
        read = url if url in links else spare if spare in links else None
        out.append((len(out) + 1, url, read))
        url = links.get(read)
    return out


@pytest.mark.parametrize("most", [1, 3, 9, 40])
def test_walks_over_random_links(spark, most):
    """Chains that end, loop or break off at missing pages, with and without a fallback."""
    rng = random.Random(most)
    name = lambda: f"p{rng.randrange(60)}"
    links = {f"p{n}": rng.choice([f"p{n + 1}", f"p{n + 1}", f"p{n + 1}", name(), None]) for n in range(60) if n % 11}
    starts = [(n, name(), rng.choice([None, name()]), rng.randint(1, most)) for n in range(80)]
    got = crawl_ops.walk(spark.createDataFrame(starts, "w int, url string, spare string, last int"),
                         spark.createDataFrame(list(links.items()), "url string, next_url string"), most, "last", "spare")
    want = {(w, *step) for w, url, spare, last in starts for step in plain_walk(url, spare, last, links)}
    assert sorted(map(repr, ((r["w"], r["hop"], r["url"], r["page_url"]) for r in got.collect()))) == sorted(map(repr, want))


def test_watch_list_rows_use_their_own_options(spark, scratch_dir):
    shop, own = f"{L}/_CustId_5_PrCategId_AD", "https://www.mercadolibre.com.mx/ofertas/_CustId_5"
    card = lambda n: li(f"https://www.mercadolibre.com.mx/MLM-10000000{n}-x", f"Taza {n}", "10")
    captures = [(shop, page([card(1), card(2)], f'<a rel="next" href="{shop}_2">next</a>'), 200, T0),
                (f"{shop}_2", None, 404, T0), (f"{L}/tienda/5", page([card(3)]), 200, T0),
                (own, page([card(4), card(5)], f'<a rel="next" href="{own}_2">next</a>'), 200, T0),
                ("https://www.mercadolibre.com.mx/tienda/5", page([card(6)]), 200, T0)]
    starts = [(1, 5, None, None, None, None), (2, 5, "", "", 1, 1), (3, 5, own, "MLM1", None, 2), (4, 5, None, "MLM9", None, None),
              (5, 5, f"{L}/tienda/6", None, None, None)]
    root = write(spark, tempfile.mkdtemp(dir=scratch_dir), seller_starts=starts, start_captures=captures, redirects=[])
    got = {r["start_id"]: (r["start_url"], r["pages"], r["error"], r["total"], [c["title"] for c in r["cards"]])
           for r in crawl.watch_sellers(spark, root).collect()}
    assert got == {
        1: (shop, 2, None, 3, ["Taza 1", "Taza 2", "Taza 3"]), 2: (shop, 1, None, 2, ["Taza 1"]),
        3: (own, 2, None, 3, ["Taza 4", "Taza 5"]), 4: (f"{L}/_CustId_5_PrCategId_MLM9", 1, None, 1, ["Taza 3"]),
        5: (f"{L}/tienda/6", 0, "fetch_failed", 0, [])}


def test_a_lookup_of_a_few_pages_skips_most_row_groups(spark, scratch_dir, sf001):
    captures = spark.read.schema(schemas.CAPTURES).parquet(f"{sf001}/captures.parquet")
    path = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "captures.parquet")
    pg.write_by_url(captures, path, rows_per_group=20)
    urls = captures.select("url").distinct().orderBy(F.xxhash64("url")).limit(4)
    found = pg.captures_of(spark.read.schema(schemas.CAPTURES).parquet(path), urls)
    assert spark_rows(found) == spark_rows(captures.join(urls, "url", "left_semi"))
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert 0 < scan.metrics().get("numOutputRows").get().value() <= captures.count() / 4
    assert spark_rows(pg.captures_of(captures, captures.select("url"))) == spark_rows(captures)
