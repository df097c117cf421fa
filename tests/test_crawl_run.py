"""A whole crawl over a small made-up site, checked result by result."""

import datetime as dt
import os

import pytest

from tianguis import schemas
from tianguis.plans import crawl

L = "https://listado.mercadolibre.com.mx"
W = "https://www.mercadolibre.com.mx"
T0 = dt.datetime(2026, 1, 20, 10, 0, 0)
CAT = f"{L}/celulares-c0/"
CAT2 = f"{L}/audio-c1/"
TRACKER = "https://click1.mercadolibre.com.mx/count?a=1"
LANDING = f"{W}/MLM-1000000003-gamma-_JM"


def li(href, title, price):
    return (f'<li class="ui-search-layout__item"><a href="{href}"></a>'
            f'<h2 class="ui-search-item__title">{title}</h2>'
            f'<span class="price-tag-fraction">{price}</span></li>')


def page(cards, extra=""):
    return f'<html><body><div id="root-app"><ol>{"".join(cards)}</ol>{extra}</div></body></html>'


# All pages, ids and prices below are made up for the test.
CAPTURES = [
    (CAT, page([li(f"{W}/MLM-1000000001-alpha-_JM", "Phone Alpha", "1,000"),
                li(f"{W}/tienda/8", "Store", "1")],
               f'<a href="{L}/tienda/8">store</a><a rel="next" href="{CAT}_Desde_49">next</a>'), 200, T0),
    (f"{CAT}_Desde_49", page([li(f"{W}/MLM-1000000001-alpha-_JM#x", "Phone Alpha v2", "1,100"),
                              li(f"{W}/beta/p/MLM2000000", "Phone Beta", "2,000")],
                             f'<a rel="next" href="{CAT}">back to 1</a>'), 200, T0),
    (f"{L}/_CustId_7_PrCategId_AD", None, 404, T0),
    (f"{L}/tienda/7", page([li(TRACKER, "Gamma Phone", "3,000"),
                            li(f"{W}/MLM-1000000009-funda-_JM", "Funda case", "100")]), 200, T0),
    (f"{L}/_CustId_8_PrCategId_AD", page([li(f"{W}/MLM-1000000004-delta-_JM", "Delta Phone", "4,000")]),
     200, T0),
    (LANDING, '<html><head><title>Gamma</title><script type="application/ld+json">'
              '{"brand": "Gamma", "image": ["g.jpg"]}</script></head><body><h1>Gamma Phone</h1>'
              '<span class="andes-money-amount__fraction">3,000</span></body></html>', 200, T0),
    (CAT2, page([li(f"{W}/MLM-1000000005-epsilon-_JM", "Epsilon Phone", "5,000")]), 200, T0),
    (f"{W}/MLM-1000000005-epsilon-_JM", None, 500, T0),
    (f"{W}/MLM-1000000005-epsilon-_JM", None, 500, T0),
    (f"{W}/MLM-1000000005-epsilon-_JM", None, 503, T0 + dt.timedelta(hours=1)),
]

LIMITS = {"max_pages_per_category": 2, "max_sellers_per_category": None, "max_pages_per_seller": 2,
          "max_items_total": 10}
REQUESTS = [
    (1, "MX", "MLM", [CAT], [7], LIMITS, {"mode": "backend"}),
    (2, "MX", "MLM", [], None, None, None),
    (3, "MX", "MLM", [CAT2], [], LIMITS, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("site"))
    tables = {
        "site_captures": CAPTURES,
        "site_requests": REQUESTS,
        "redirects": [(TRACKER, LANDING)],
        "stored_listings": [],
        "fx_rates": [(dt.date(2026, 1, 30), 0.05)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def run(spark, folder):
    return crawl.Crawl(spark, folder)


def test_category_inventory(spark, folder):
    rows = crawl.category_inventory(spark, folder).collect()
    totals = {r["seed"]: r["totals"] for r in rows if r["kind"] == "totals"}
    c = totals[CAT]
    assert (c["pages"], c["error"], c["total"], c["valid"], c["sellers"]) == (2, None, 2, 2, 1)
    assert totals[CAT2]["valid"] == 1
    cards = {(r["seed"], r["card"]["permalink"]): r["card"] for r in rows if r["kind"] == "card"}
    assert set(cards) == {(CAT, f"{W}/MLM-1000000001-alpha-_JM"), (CAT, f"{W}/beta/p/MLM2000000"),
                          (CAT2, f"{W}/MLM-1000000005-epsilon-_JM")}
    alpha = cards[(CAT, f"{W}/MLM-1000000001-alpha-_JM")]
    assert (alpha["title"], alpha["price_mxn"], alpha["page_no"], alpha["pos"]) == ("Phone Alpha v2", 1100.0, 1, 0)
    sellers = [(r["seed"], r["seller"]["seller_id"], r["seller"]["source_url"]) for r in rows if r["kind"] == "seller"]
    assert sellers == [(CAT, 8, CAT)]


def test_seller_frontier_and_inventory(run):
    frontier = [(r["seller_id"], r["is_seed"], r["rank"]) for r in
                run.seller_frontier().filter("request_id = 1").orderBy("rank").collect()]
    assert frontier == [(7, True, 1), (8, False, 2)]
    inv = {r["seller_id"]: r for r in run.seller_inventory().filter("request_id = 1").collect()}
    s7 = inv[7]
    assert (s7["pages"], s7["error"], s7["total"], s7["valid"], s7["trackers_resolved"]) == (1, None, 2, 1, 1)
    assert s7["sample_permalink"] == LANDING
    assert inv[8]["sample_permalink"] == f"{W}/MLM-1000000004-delta-_JM"


def test_item_frontier_and_enrichment(run):
    frontier = {(r["request_id"], r["order"], r["url"], r["route"]) for r in run.item_frontier().collect()}
    assert frontier == {(1, 1, LANDING, "seller_path"), (1, 2, f"{W}/MLM-1000000004-delta-_JM", "seller_path"),
                        (2, None, None, "empty"), (3, 1, f"{W}/MLM-1000000005-epsilon-_JM", "permalink_fallback")}
    items = {(r["request_id"], r["permalink"]): r for r in run.enrich_items().collect()}
    gamma = items[(1, LANDING)]
    assert (gamma["error"], gamma["brand"], gamma["title"], gamma["needs_enrichment"]) == (None, "Gamma", "Gamma Phone", False)
    assert items[(1, f"{W}/MLM-1000000004-delta-_JM")]["error"] == "fetch_failed"
    assert items[(2, None)]["error"] == "no_input"
    stats = {r["request_id"]: (r["attempted"], r["enriched"], r["errors"]) for r in run.enrichment_stats().collect()}
    assert stats == {1: (2, 1, 1), 2: (0, 0, 0), 3: (1, 0, 1)}


def test_retry_queue(run):
    rows = {r["url"]: (r["requests"], r["attempts"], r["last_status"], r["retry"]) for r in run.retry_queue().collect()}
    assert rows == {f"{W}/MLM-1000000004-delta-_JM": (1, 0, None, True),
                    f"{W}/MLM-1000000005-epsilon-_JM": (1, 2, 503, True)}


def test_run_stores_new_listings_once(spark, folder, tmp_path):
    from tianguis.sources.store import ListingStore
    root = str(tmp_path / "store")
    rows = crawl.inventory_run(spark, folder, root).collect()
    reports = {r["request_id"]: r["report"] for r in rows if r["kind"] == "report"}
    one = reports[1]
    assert (one["items_found"], one["total_enriched"], one["enrichment_errors"], one["ok"]) == (2, 1, 1, True)
    assert (one["sellers_total_in_plan"], one["sellers_total_scraped"]) == (1, 2)
    assert (one["exportable"], one["new_listings"]) == (1, 1)
    assert reports[2]["ok"] is False and reports[2]["categories_total_in_plan"] == 0
    assert sorted((r["request_id"], r["item"]["error"] or "") for r in rows if r["kind"] == "item") == [
        (1, ""), (1, "fetch_failed"), (2, "no_input"), (3, "fetch_failed")]
    listings = [(r["request_id"], r["listing"]["channelItemId"], r["listing"]["sellPriceUsd"])
                for r in rows if r["kind"] == "listing"]
    assert listings == [(1, "MLM1000000003", 150.0)]
    assert [r["channelItemId"] for r in ListingStore(spark, root).read().collect()] == ["MLM1000000003"]
    again = crawl.inventory_run(spark, folder, root).collect()
    assert not [r for r in again if r["kind"] == "listing"]
    assert ListingStore(spark, root).read().count() == 1
