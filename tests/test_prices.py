import datetime as dt
import math
import random
import statistics

import pytest

from tests.helpers import assert_same, duck
from tianguis import schemas
from tianguis.operators import availability, matching, offers
from tianguis.operators import prices as price_ops
from tianguis.operators.analytics import exact_median
from tianguis.plans import prices

CASES = {
    "price_anomalies": (prices.price_anomalies, prices.PRICE_ANOMALIES_SQL),
    "seller_price_position": (prices.seller_price_position, prices.SELLER_PRICE_POSITION_SQL),
    "match_catalog_products": (prices.match_catalog_products, prices.MATCH_CATALOG_PRODUCTS_SQL),
    "channel_price_gaps": (prices.channel_price_gaps, prices.CHANNEL_PRICE_GAPS_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)


def test_median_and_number_of_values(spark):
    """One group that spans several ranges, small ones, and rows without a group or a value."""
    rows = [("big", float(n * 7 % 1000)) for n in range(1000)] + [("two", 1.0), ("two", 4.0), ("one", 5.0), ("same", 2.0), ("same", 2.0), ("same", 2.0),
                                                                  ("none", None), (None, 3.0), ("two", None)]
    got = exact_median(spark.createDataFrame(rows, "k string, v double").repartition(4), "k", "v").collect()
    assert {r["k"]: (r["median"], r["n"]) for r in got} == {"big": (499.5, 1000), "two": (2.5, 2), "one": (5.0, 1), "same": (2.0, 3)}


def test_anomalies_need_a_usual_price(spark):
    """Made-up cards of four listings; prices that are missing, not finite or not above zero have no say."""
    site = "https://www.mercadolibre.com.mx/MLM-{}-x"
    seen = {1000000001: [10.0, 10.0, 31.0, None, float("nan"), 0.0, -1.0, float("inf")], 1000000002: [10.0, 90.0], 1000000003: [30.0, 10.0, 30.0, 9.0]}
    rows = [(site.format(item), "x", price, None, "MXN", f"{item}-{n}", 1, 0) for item, found in seen.items() for n, price in enumerate(found)]
    rows += [("", "x", price, None, "MXN", f"no link {n}", 1, 0) for n, price in enumerate([1.0, 1.0, 50.0])]
    df = price_ops.price_anomalies(spark.createDataFrame([*rows, *rows[:3]], schemas.RAW_CARDS), 2.0)
    assert sorted((r["seed"], r["median_price"], r["group_size"]) for r in df.collect()) == [("1000000001-2", 10.0, 3), ("1000000003-3", 20.0, 4)]


def test_cards_are_reduced_once_for_medians_and_comparison(spark, sf001):
    plan = prices.price_anomalies(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "raw_cards" not in plan and "hashpartitioning(seed" not in plan


def test_listing_availability(spark):
    """All listings and pages below are made up for the test."""
    item = "https://www.mercadolibre.com.mx/MLM-100000000{}-x-_JM"
    page = '<html><body><span class="andes-badge">{}</span></body></html>'
    day = lambda n: dt.datetime(2026, 1, n)
    captures = [
        (item.format(1), page.format("Nuevo"), 200, day(1)), (item.format(1), None, 404, day(2)),
        (item.format(2), None, 410, day(1)), (item.format(2), page.format("Usado"), 200, day(3)),
        (item.format(2) + "?a=1", "<p>", 200, day(3)),
        (item.format(3), None, 500, day(4)), (item.format(3), "", 200, day(4)),
        (item.format(4), page.format("Nuevo"), 200, day(5)), (item.format(4), None, 404, day(5)),
    ]
    keys = ["MLM1000000001", "MLM1000000002", "MLM1000000003", "MLM1000000004", "MLM1000000002", "", None]
    store = [(n, "mercadolibre", "MLM", key) + (None,) * 11 for n, key in enumerate(keys)]
    store.append((7, "mercadolibre", "MLA", keys[0]) + (None,) * 11)
    rows = availability.listing_availability(spark.createDataFrame(store, schemas.STORED_LISTINGS),
                                             spark.createDataFrame(captures, schemas.CAPTURES)).collect()
    got = {r["sellListingId"]: (r["state"], r["checked_at"], r["last_seen"], r["condition"]) for r in rows}
    assert got == {0: ("gone", day(2), day(1), "nuevo"), 1: ("available", day(3), day(3), "usado"),
                   2: ("unknown", None, None, None), 3: ("available", day(5), day(5), "nuevo"),
                   4: ("available", day(3), day(3), "usado")}


def title_cards(titles, products):
    site = "https://www.mercadolibre.com.mx"
    return [(f"{site}/x/p/MLM{9000 + n}" if n < products else f"{site}/MLM-{1000000 + n}-x", title, 1.0, None, "MXN", f"s{n}", 1, 0)
            for n, title in enumerate(titles)]


def test_titles_without_words_and_repeated_cards(spark):
    """Made-up cards: no title, no words, no link, an equal title, and a card that comes twice."""
    rows = title_cards(["Taza azul", "taza AZUL", None, "!!", "azul taza", "taza azul 1"], 1)
    no_link = ("", "taza azul", 1.0, None, "MXN", "s9", 1, 0)
    got = matching.match_catalog_products(spark.createDataFrame([*rows, rows[1], no_link], schemas.RAW_CARDS), 0.6).collect()
    assert sorted((r["seed"], r["product_id"], round(r["similarity"], 4)) for r in got) == [
        ("s1", "MLM9000", 1.0), ("s4", "MLM9000", 1.0), ("s5", "MLM9000", round(2 / 3, 4))]


def test_very_long_titles_find_each_other(spark):
    words = [f"w{n}" for n in range(500)]
    titles = [" ".join(words), " ".join(words[:40]), " ".join(words[50:] + ["x"] * 9), " ".join(words[:18] + words[22:40]), " ".join(words[:350])]
    got = matching.match_catalog_products(spark.createDataFrame(title_cards(titles, 2), schemas.RAW_CARDS)).collect()
    assert {r["seed"]: (r["product_id"], round(r["similarity"], 4)) for r in got} == {
        "s2": ("MLM9000", round(450 / 501, 4)), "s3": ("MLM9001", 0.9)}


def test_large_keys_are_compared_in_blocks(spark, monkeypatch):
    """Made-up titles that all share their rare words."""
    monkeypatch.setattr(matching, "BLOCK_TITLES", 7)
    titles = [f"a b c d e f g h i {n}" for n in range(60)]
    got = matching.match_catalog_products(spark.createDataFrame(title_cards(titles, 30), schemas.RAW_CARDS)).collect()
    assert {r["seed"]: (r["product_id"], round(r["similarity"], 4)) for r in got} == {f"s{n}": ("MLM9000", round(9 / 11, 4)) for n in range(30, 60)}


def most_joined_rows(df):
    """Most rows that a join of the plan made; ``df`` has been collected."""
    def walk(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        own = [node.metrics().apply("numOutputRows").value()] if "Join" in kind else []
        return own + [rows for n in range(node.children().size()) for rows in walk(node.children().apply(n))]
    return max(walk(df._jdf.queryExecution().executedPlan()))


def test_titles_of_usual_length_are_not_joined_in_pairs(spark):
    """Made-up titles that are all similar: 300 products and 300 cards, 90,000 pairs."""
    titles = [f"a b c d e f g h i {n}" for n in range(600)]
    df = matching.match_catalog_products(spark.createDataFrame(title_cards(titles, 300), schemas.RAW_CARDS))
    assert {(r["seed"], r["product_id"], round(r["similarity"], 4)) for r in df.collect()} == {
        (f"s{n}", "MLM9000", round(9 / 11, 4)) for n in range(300, 600)}
    assert most_joined_rows(df) < 3_000


def test_long_and_usual_titles_find_each_other(spark, monkeypatch):
    """Made-up titles of 10 to 22 words with much in common, compared in small blocks where they are long."""
    monkeypatch.setattr(matching, "BLOCK_TITLES", 7)
    rng = random.Random(5)
    words = "abcdefghijklmnopqrstuvwxyz"
    titles = [" ".join(rng.sample(words[:size + 2], size)) for size in (rng.randint(10, 22) for _ in range(200))]
    share = lambda one, other: len(set(one.split()) & set(other.split())) / len(set(one.split()) | set(other.split()))
    want = {}
    for n in range(100, 200):
        best = min((-share(titles[n], titles[i]), f"MLM{9000 + i}") for i in range(100))
        if -best[0] >= 0.8:
            want[f"s{n}"] = (best[1], -best[0])
    got = matching.match_catalog_products(spark.createDataFrame(title_cards(titles, 100), schemas.RAW_CARDS)).collect()
    assert {r["seed"]: (r["product_id"], r["similarity"]) for r in got} == want


@pytest.mark.parametrize("least", [0.3, 0.5, 0.6, 0.75, 0.8, 0.9, 1.0])
def test_no_similar_title_is_missed(spark, least):
    """Random made-up titles against a comparison of every pair."""
    rng = random.Random(int(least * 100))
    site = "https://www.mercadolibre.com.mx"
    titles = [" ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 14))) for _ in range(160)]
    cards = [(f"{site}/x/p/MLM{9000 + n % 50}" if n < 80 else f"{site}/MLM-1000000{n}-x", title, 1.0, None, "MXN", f"s{n}", 1, 0)
             for n, title in enumerate(titles)]
    want = {}
    for n in range(80, 160):
        mine = set(titles[n].split())
        near = [(-len(mine & set(o.split())) / len(mine | set(o.split())), f"MLM{9000 + i % 50}") for i, o in enumerate(titles[:80])]
        if -min(near)[0] >= least:
            want[f"s{n}"] = (min(near)[1], -min(near)[0])
    got = matching.match_catalog_products(spark.createDataFrame(cards, schemas.RAW_CARDS), least).collect()
    assert {r["seed"]: (r["product_id"], r["similarity"]) for r in got} == want


OFFERS = "offer_id long, title string, price_mxn double"


def made_up_offers(n, first=0):
    """Prices that follow the words of the titles; one in thirty is ten times too high."""
    rng = random.Random(first)
    worth = {"taza": 100, "plato": 180, "jarra": 420}
    size = {"chica": 1.0, "mediana": 1.6, "grande": 2.3}
    out = []
    for i in range(first, first + n):
        kind, how = rng.choice(list(worth)), rng.choice(list(size))
        words = [kind, how, f"{rng.choice([1, 2])}PZ", rng.choice(["azul", "roja"])]
        rng.shuffle(words)
        out.append((i, " ".join(words).upper() if i % 4 else " ".join(words), worth[kind] * size[how] * rng.uniform(0.9, 1.1) * (10 if i % 30 == 7 else 1)))
    return out


def test_expected_prices_are_near_and_find_wrong_ones(spark, tmp_path):
    odd = [(9001, None, 5.0), (9002, "!!!", 5.0), (9003, "taza", None), (9004, "taza", 0.0), (9005, "taza", -1.0), (9006, "taza", float("nan"))]
    rows = offers.expected_prices(spark.createDataFrame(made_up_offers(600) + odd, OFFERS), str(tmp_path / "a")).collect()
    assert sorted(r["offer_id"] for r in rows) == list(range(600))
    assert statistics.median(abs(math.log(r["ratio"])) for r in rows) < 0.1
    assert {r["offer_id"] for r in rows if r["is_anomaly"]} == {i for i in range(600) if i % 30 == 7}
    later = spark.createDataFrame([*made_up_offers(60, 1000), (2000, "florero", 300.0)], OFFERS)
    scored = offers.score_offers(offers.usable_offers(later), str(tmp_path / "a")).collect()
    assert {r["offer_id"] for r in scored if r["is_anomaly"]} >= {i for i in range(1000, 1060) if i % 30 == 7}
    assert all(r["expected_price"] > 0 for r in scored)


def test_an_offer_does_not_influence_its_own_expected_price(spark, tmp_path):
    base = made_up_offers(90)
    expect = lambda rows, name: {r["offer_id"]: r["expected_price"] for r in offers.expected_prices(
        spark.createDataFrame(rows, OFFERS), str(tmp_path / name)).collect()}
    changed = [(i, t, p * 50 if i == 3 else p) for i, t, p in base]
    assert expect(base, "a")[3] == pytest.approx(expect(changed, "b")[3], rel=1e-6)


def test_few_offers(spark, tmp_path):
    run = lambda rows, name: offers.expected_prices(spark.createDataFrame(rows, OFFERS), str(tmp_path / name)).collect()
    assert run([], "none") == []
    assert [r["expected_price"] for r in run([(1, "taza", 5.0)], "one")] == [None]


@pytest.mark.parametrize("which", ["sf001"])
def test_expected_prices_of_a_whole_table(spark, request, which):
    rows = prices.expected_prices(spark, request.getfixturevalue(which)).collect()
    assert statistics.median(abs(math.log(r["ratio"])) for r in rows) <= 0.15
