import datetime as dt

import pytest
from pyspark.sql import functions as F

from tianguis import schemas
from tianguis.operators import pages as pg
from tianguis.plans import pages
from tests.helpers import assert_same, duck, shuffled_types

# Every page below is made up for the test.
T0 = dt.datetime(2025, 11, 1, 12, 0, 0)
L = "https://listado.mercadolibre.com.mx"
W = "https://www.mercadolibre.com.mx"

CARDS_PAGE = f"""<html><body><div id="root-app"><ol>
<li class="ui-search-layout__item"><a href="{W}/MLM-1000000001-phone-_JM#pos=1"><img alt="Alt title"></a>
<h2 class="ui-search-item__title">Apple <b>iPhone</b> &amp; case</h2>
<span class="price-tag-fraction">1,299</span><br><p>text</li>
<li class="ui-search-layout__item"><a href="https://other.example/x">off</a>
<a href="{W}/tienda/100">store</a></li>
<li class="ui-search-layout__item"><a href="{W}/publi/MLM1">ad</a></li>
<li class="ui-search-layout__item"><a href="https://elsewhere.example">x</a></li>
<li class="ui-search-layout__item" data-title="Data Title"><a href="{W}/teclado-gamer_rgb/p/MLM123?x=1#f">
<img alt="ab"></a><span class="price-tag-fraction">n/a</span>
<div class="ui-price__part--integer"><span class="andes-money-amount__fraction">7,899</span></div></li>
<li class="ui-search-layout__item"><a href="{W}/MLM2000000002"></a><i data-price="55"></i></li>
</ol>
<li class="ui-search-result">ignored: the first layout already matched</li>
<a rel="next">no href here</a><a title="Siguiente" href="{L}/x_Desde_49">later kind</a>
</div></body></html>"""

LINKS_PAGE = f"""<html><body><header><a href="{W}/MLM-1000000009-outside-_JM">Outside root</a></header>
<main class="ui-search-main">
<a href="{W}/MLM-1000000010-one-_JM#a"><img src="x.png"></a>
<a href="{W}/MLM-1000000010-one-_JM#b">Text after image</a>
<a href="{W}/tienda/55" title="A store">store</a>
<a href="{L}/_CustId_77_PrCategId_AD">seller</a>
<a href="{W}/categoria-c1/" title="Category">cat</a>
<a href="{W}/x/p/MLM999" title="ab">short</a>
<a href="{W}/y/up/MLMU5" title="Unified title">t</a>
<a href="{W}/MLM-1000000011-two-_JM" title="">Two &eacute;</a>
<a href="{L}/tienda/123">s</a><a href="{L}/tienda/mi-tienda">named</a><a href="{L}/tienda/0">zero</a>
<a href="{L}/_CustId_456_PrCategId_AD_Desde_49">p2</a><a href="{L}/tienda/123?x">again</a>
<li class="andes-pagination__button--next"><a href="{L}/y_Desde_49&amp;z=1">next</a></li>
</main></body></html>"""

DETAIL_BROKEN_FIRST = f"""<html><head><title>Head title</title>
<script type="application/ld+json">{{not json</script>
<script type="Application/LD+JSON">[1, {{"@type": "BreadcrumbList", "brand": {{"name": "Acme"}},
 "image": ["a.jpg", 3]}}]</script></head>
<body><h1>  </h1><span class="andes-badge"> Nuevo  </span>
<span class="andes-money-amount__fraction">2,500</span></body></html>"""

DETAIL_EMPTY = """<html><head><script type="application/ld+json">   </script></head>
<body><h1>Main <i>heading</i></h1></body></html>"""

DETAIL_NONE = """<html><body><span itemprop="condition">USADO</span></body></html>"""

DETAIL_STRING = """<html><head><script type="application/ld+json">{"brand": "Zeta", "image": "one.jpg",
"brand": "Zed"}</script></head><body></body></html>"""


@pytest.fixture(scope="module")
def captures(spark):
    rows = [
        (f"{L}/celulares-c0/", CARDS_PAGE, 200, T0),
        (f"{L}/celulares-c0/", None, 500, T0 + dt.timedelta(days=1)),
        (f"{L}/audio-c1/", LINKS_PAGE, 200, T0),
        (f"{L}/audio-c1/", "<html>older</html>", 200, T0 - dt.timedelta(days=1)),
        (f"{W}/MLM-1000000001-phone-_JM", DETAIL_BROKEN_FIRST, 200, T0),
        (f"{W}/x/p/MLM1234567", DETAIL_EMPTY, 200, T0),
        (f"{W}/MLM1000000003", DETAIL_NONE, 200, T0),
        (f"{W}/MLM1000000004", DETAIL_STRING, 200, T0),
        (f"{W}/MLM1000000005", None, 404, T0),
    ]
    return spark.createDataFrame(rows, schemas.CAPTURES)


def facts(captures, detail=False):
    f = pg.is_detail_url(F.col("url")) if detail else pg.page_kind(F.col("url")) != "detail"
    return pg.good_page_facts(captures, f)


def test_layout_cards(captures):
    got = {r["pos"]: r for r in pg.card_layout_cards(facts(captures)).collect()}
    assert sorted(got) == [0, 4, 5]
    first = got[0]
    assert first["permalink"] == f"{W}/MLM-1000000001-phone-_JM"
    assert first["title"] == "AppleiPhone& case"
    assert first["price_mxn"] == 1299.0
    assert got[4]["permalink"] == f"{W}/teclado-gamer_rgb/p/MLM123?x=1"
    assert got[4]["title"] == "Data Title"
    assert got[4]["price_mxn"] == 7899.0
    assert got[5]["title"] == "MLM2000000002"
    assert got[5]["price_mxn"] is None


def test_bare_link_cards(captures):
    got = [(r["pos"], r["permalink"], r["title"]) for r in
           pg.bare_link_cards(facts(captures)).orderBy("pos").collect()]
    assert [(p, t) for _, p, t in got] == [
        (f"{W}/y/up/MLMU5", "Unified title"), (f"{W}/MLM-1000000011-two-_JM", "Two é")]


def test_next_links(captures):
    got = {r["url"]: r["next_url"] for r in pg.next_links(facts(captures)).collect()}
    assert got == {f"{L}/celulares-c0/": None, f"{L}/audio-c1/": f"{L}/y_Desde_49&z=1"}


def test_sellers(captures):
    got = sorted((r["url"], r["seller_id"], r["seller_url"]) for r in pg.page_sellers(facts(captures)).collect())
    assert got == [(f"{L}/audio-c1/", 55, f"{L}/tienda/55"), (f"{L}/audio-c1/", 77, f"{L}/tienda/77"),
                   (f"{L}/audio-c1/", 123, f"{L}/tienda/123"), (f"{L}/audio-c1/", 456, f"{L}/tienda/456"),
                   (f"{L}/celulares-c0/", 100, f"{L}/tienda/100")]


def test_jsonld(captures):
    got = {r["url"]: r for r in pg.page_jsonld(facts(captures, detail=True)).collect()}
    broken = got[f"{W}/MLM-1000000001-phone-_JM"]
    assert broken["has_jsonld"] and broken["brand"] == "Acme" and broken["images"] == ["a.jpg", "3"]
    empty = got[f"{W}/x/p/MLM1234567"]
    assert empty["has_jsonld"] and empty["jsonld"] == "{}" and empty["images"] == [] and empty["brand"] is None
    none = got[f"{W}/MLM1000000003"]
    assert not none["has_jsonld"] and none["jsonld"] is None and none["images"] is None
    string = got[f"{W}/MLM1000000004"]
    assert string["brand"] == "Zed" and string["images"] == ["one.jpg"]
    assert f"{W}/MLM1000000005" not in got


def test_items(captures):
    got = {r["url"]: r for r in pg.page_items(facts(captures, detail=True)).collect()}
    a = got[f"{W}/MLM-1000000001-phone-_JM"]
    assert (a["title"], a["price_mxn"], a["condition"], a["needs_enrichment"]) == ("Head title", 2500.0, "nuevo", False)
    assert a["attributes"].startswith('{"jsonld":{') and a["item_id"] == "MLM1000000001"
    b = got[f"{W}/x/p/MLM1234567"]
    assert (b["title"], b["product_id"], b["id_source"]) == ("Mainheading", "MLM1234567", "product_id")
    c = got[f"{W}/MLM1000000003"]
    assert (c["title"], c["condition"], c["needs_enrichment"], c["captured_at_utc"]) == \
        ("unknown", "usado", True, "2025-11-01T12:00:00Z")


CASES = [
    ("latest_captures", pages.latest_captures, pages.LATEST_CAPTURES_SQL),
    ("fetch_health", pages.fetch_health, pages.FETCH_HEALTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_sellers_of_the_latest_good_capture(spark, tmp_path):
    """Only seller links are shuffled, not all that a page holds; failed, empty and repeated captures change nothing."""
    store = lambda *ids: "".join(f'<a href="{L}/tienda/{i}">x</a>' for i in ids)
    later = T0 + dt.timedelta(days=1)
    rows = [(f"{L}/a", store(1, 2), 200, T0), (f"{L}/a", store(3, 3, 0, "name"), 200, later), (f"{L}/a", store(3, 3, 0, "name"), 200, later),
            (f"{L}/a", store(4), 500, later + dt.timedelta(days=1)), (f"{L}/b", None, 200, T0), (f"{L}/b", store(5), 200, T0),
            (f"{L}/c", store(6), 200, T0), (f"{L}/c", "", 200, later), (f"{W}/MLM1", f'<a href="{L}/_CustId_7_x">x</a>', 200, T0)]
    spark.createDataFrame(rows, schemas.CAPTURES).write.parquet(str(tmp_path / "captures.parquet"))
    sellers = pages.extract_sellers(spark, str(tmp_path))
    types = shuffled_types(sellers)
    assert any("seller_hrefs" in t for t in types) and not any("cards" in t for t in types)
    assert sorted((r["url"], r["seller_id"]) for r in sellers.collect()) == [(f"{L}/a", 3), (f"{L}/b", 5), (f"{W}/MLM1", 7)]
