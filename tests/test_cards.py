import pytest

from tianguis import schemas
from tianguis.operators import cards as card_ops
from tianguis.plans import cards
from tests.helpers import assert_same, duck, shuffles

CASES = [
    ("classify_listings", cards.classify_listings, cards.CLASSIFY_LISTINGS_SQL),
    ("flag_enrichment", cards.flag_enrichment, cards.FLAG_ENRICHMENT_SQL),
    ("dedup_cards", cards.dedup_cards, cards.DEDUP_CARDS_SQL),
    ("card_stats", cards.card_stats, cards.CARD_STATS_SQL),
    ("category_summary", cards.category_summary, cards.CATEGORY_SUMMARY_SQL),
    ("top_cards_per_seller", cards.top_cards_per_seller, cards.TOP_CARDS_PER_SELLER_SQL),
    ("listing_ids", cards.listing_ids, cards.LISTING_IDS_SQL),
    ("listing_keys", cards.listing_keys, cards.LISTING_KEYS_SQL),
    ("product_price_spread", cards.product_price_spread, cards.PRODUCT_PRICE_SPREAD_SQL),
    ("seller_product_groups", cards.seller_product_groups, cards.SELLER_PRODUCT_GROUPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def repeated_cards(spark):
    """Made-up cards: a listing seen three times and copied, one without a title, one without a link."""
    a, b = "https://www.mercadolibre.com.mx/a", "https://www.mercadolibre.com.mx/b"
    rows = [(a, "old", 1.0, 7, "MXN", "s", 1, 2), (a, "new", 3.0, 7, "MXN", "s", 2, 1), (a, "new", 3.0, 7, "MXN", "s", 2, 1),
            (a, "mid", 2.0, None, "MXN", "s", 1, 9), (b, "named", 5.0, None, None, "s", 1, 3), (b, None, None, None, None, "s", 1, 4),
            ("", "no link", 6.0, None, "MXN", "s", 1, 5), (a, "other seed", 9.0, None, "MXN", "t", 1, 1)]
    return spark.createDataFrame(rows, schemas.RAW_CARDS).repartition(3)


def test_last_values_win_and_copies_count_once(spark):
    got = card_ops.dedup_cards(repeated_cards(spark)).select("seed", "permalink", "title", "price_mxn", "seller_id", "page_no", "pos", "occurrences")
    a, b = "https://www.mercadolibre.com.mx/a", "https://www.mercadolibre.com.mx/b"
    want = {("s", a, "new", 3.0, 7, 1, 2, 3), ("s", b, None, None, None, 1, 3, 2), ("s", "", "no link", 6.0, None, 1, 5, 1),
            ("t", a, "other seed", 9.0, None, 1, 1, 1)}
    assert {tuple(r) for r in got.collect()} == want
    titles = card_ops.dedup_cards(repeated_cards(spark), values=["title"]).select("seed", "permalink", "title", "page_no", "pos")
    assert {tuple(r) for r in titles.collect()} == {(*r[:3], *r[5:7]) for r in want}


def test_cards_are_shuffled_once_where_occurrences_are_not_read(spark, sf001):
    raw = spark.read.schema(schemas.RAW_CARDS).parquet(f"{sf001}/raw_cards.parquet")
    assert shuffles(card_ops.dedup_cards(raw).drop("occurrences")) == 1
