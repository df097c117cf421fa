import pytest
from pyspark.sql import functions as F

from tianguis.operators import crawl as crawl_ops
from tianguis.plans import crawl
from tests.helpers import assert_same, duck

CASES = [
    ("request_seeds", crawl.request_seeds, crawl.REQUEST_SEEDS_SQL),
    ("seller_seed_urls", crawl.seller_seed_urls, crawl.SELLER_SEED_URLS_SQL),
    ("lookup_pages", crawl.lookup_pages, crawl.LOOKUP_PAGES_SQL),
    ("resolve_redirects", crawl.resolve_redirects, crawl.RESOLVE_REDIRECTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_walk_cycle_cap_failure_and_fallback(spark):
    # A made-up page graph: a -> b -> a (cycle), c -> missing, s1 fails and falls back to store.
    nodes = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("c", "gone"), ("store", "s2"), ("s2", None)], "url string, next_url string")
    starts = spark.createDataFrame([("A", "a", 5, None), ("C", "c", 5, None), ("S", "s1", 4, "store"),
                                    ("Z", "nowhere", 3, "nowhere-else")],
                                   "w string, url string, cap int, fb string")
    got = crawl_ops.walk(starts, nodes, 5, cap="cap", fallback="fb")
    rows = sorted((r["w"], r["hop"], r["url"], r["page_url"], r["ok"]) for r in got.collect())
    assert rows == [
        ("A", 1, "a", "a", True), ("A", 2, "b", "b", True), ("A", 3, "a", "a", True),
        ("A", 4, "b", "b", True), ("A", 5, "a", "a", True),
        ("C", 1, "c", "c", True), ("C", 2, "gone", None, False),
        ("S", 1, "s1", "store", True), ("S", 2, "s2", "s2", True),
        ("Z", 1, "nowhere", None, False),
    ]


def test_walk_respects_global_hops(spark):
    nodes = spark.createDataFrame([("a", "b"), ("b", "a")], "url string, next_url string")
    starts = spark.createDataFrame([("a", "a")], "seed string, url string")
    got = crawl_ops.walk(starts, nodes, 3).orderBy("hop").select("hop", "url").collect()
    assert [(r["hop"], r["url"]) for r in got] == [(1, "a"), (2, "b"), (3, "a")]


def test_walk_ends_with_the_longest_chain(spark):
    # Made-up pages: 1 to 7, then back to 3.  The cap is far larger than the site.
    nodes = spark.createDataFrame([(str(n), str(n + 1 if n < 7 else 3)) for n in range(1, 8)], "url string, next_url string")
    starts = spark.createDataFrame([("w", "1", 5000)], "w string, url string, cap int")
    got = [r["url"] for r in crawl_ops.walk(starts, nodes, 5000, cap="cap").orderBy("hop").collect()]
    assert got == ["1", "2"] + [str(3 + n % 5) for n in range(4998)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_follow_pagination_matches_a_plain_walk(spark, request, which):
    from tianguis.plans import pages
    folder = request.getfixturevalue(which)
    con = duck(folder)
    edges = {r["url"]: r["next_url"] for r in pages.extract_next_links(spark, folder).collect()}
    good = {u for (u,) in con.sql("SELECT DISTINCT url FROM captures "
                                  "WHERE status = 200 AND html IS NOT NULL").fetchall()}
    seeds = {u for (u,) in con.sql("SELECT DISTINCT unnest(category_urls) FROM scrape_requests").fetchall()
             if u is not None and u.startswith("http")}
    want = set()
    for seed in seeds:
        url, hop = seed, 1
        while True:
            ok = url in good
            want.add((seed, hop, url, ok))
            nxt = edges.get(url) if ok else None
            if not nxt or hop >= 3:
                break
            url, hop = nxt, hop + 1
    got = {(r["seed"], r["hop"], r["url"], r["ok"]) for r in crawl.follow_pagination(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_accounts_for_every_request(spark, request, which):
    run = crawl.Crawl(spark, request.getfixturevalue(which))
    report = run.inventory_run().filter("kind = 'report'").select("request_id")
    assert report.exceptAll(run.requests.select("request_id").distinct()).isEmpty()
    checks = [(run.category_totals(), ["seed", "max_pages"]), (run.seller_inventory(), ["request_id", "seller_id"]),
              (run.item_frontier(), ["request_id", "url"]), (report, ["request_id"])]
    for df, key in checks:
        assert df.groupBy(*key).count().filter("count > 1").isEmpty(), key
    assert run.enrich_items().count() == run.item_frontier().count()
    stats = run.enrichment_stats().agg(*[F.sum(c).alias(c) for c in ("attempted", "enriched", "errors")]).first()
    assert stats["attempted"] == stats["enriched"] + stats["errors"] > 0
