"""Export of loose items: permalink recovery, validation gate, identity, prices,
the 24-field sell listing, the anti-join against the store and the summary.

Input is the object lines of the NDJSON reader: ``seq``, ``item`` (text) and
``v`` (VARIANT).  Every decision is a native expression over the variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.functions import attributes as A
from tianguis.functions import identity
from tianguis.functions import jsonvals as J
from tianguis.functions.text import DECIMAL_TEXT, is_finite, strip_ws
from tianguis.functions.timestamps import default_capture_time, listing_timestamp

LISTING_HINTS = ["/MLM", "/p/", "/up/"]

# Fields of an item object that each part of the export reads.  A job types only those it needs.
URL_FIELDS = list(profile.PERMALINK_ALIASES)
GATE_FIELDS = [*URL_FIELDS, "title", "price_mxn", "price", "currency"]
KEY_FIELDS = [*GATE_FIELDS, "item_id", "product_id", "up_id", "channel_item_id", "id_source"]
LISTING_FIELDS = [*KEY_FIELDS, "pictures", "attributes", "brand", "condition", "captured_at_utc"]
RECHECK_FIELDS = ["price_mxn", "price", "needs_enrichment", "attributes"]

# Fields that may hold a number, and others whose JSON type matters.
NUMBER_FIELDS = ["price_mxn", "price"]
KIND_FIELDS = ["currency", "needs_enrichment", "pictures", "attributes"]


def _k(n):
    return F.col(f"j_k_{n}")


def _s(n):
    return F.col(f"j_s_{n}")


def _d(n):
    return F.col(f"j_d_{n}")


def _j(n):
    return F.col("j")[n]


def _absent(n):
    """Whether a field is missing, null or the empty string."""
    return _k(n).isNull() | (_k(n) == "null") | F.coalesce(_s(n) == "", F.lit(False))


def typed_items(objs: DataFrame, fields: list[str]) -> DataFrame:
    """Object lines with the named fields parsed and typed once (columns ``j_*``)."""
    return J.typed_fields(objs.select("seq", "item"), "item", fields, NUMBER_FIELDS, KIND_FIELDS)


def recover_permalinks(objs: DataFrame, fields: list[str] = URL_FIELDS) -> DataFrame:
    """Add ``permalink`` and ``field``: where the item's URL was found.

    The first alias field (permalink, url, item_url, detail_url) holding a
    non-empty string wins, stripped.  Failing that, the first field in the
    line's own key order whose string value names the marketplace and looks
    like a listing URL, taken whole.  ``fields`` are typed for later steps.
    """
    df = typed_items(objs, fields)
    alias = None
    for name in profile.PERMALINK_ALIASES:
        pick = F.when(_s(name) != "", F.struct(F.lit(name).alias("field"), strip_ws(_s(name)).alias("url")))
        alias = pick if alias is None else F.coalesce(alias, pick)
    df = df.withColumn("_alias", alias)
    need_scan = F.col("_alias").isNull() | (F.col("_alias.url") == "")
    entries = F.map_entries(F.from_json(F.col("item"), "map<string,variant>"))
    df = df.withColumn("_entries", F.when(need_scan, entries))

    def last_value(k):
        return F.element_at(F.filter(F.col("_entries"), lambda e: e["key"] == k), -1)["value"]

    keyed = F.transform(F.array_distinct(F.transform(F.col("_entries"), lambda e: e["key"])),
                        lambda k: F.struct(k.alias("key"), F.try_variant_get(last_value(k), "$", "string").alias("s"),
                                           J.kind(last_value(k)).alias("kind")))
    df = df.withColumn("_keyed", keyed)

    def looks_like_listing(e):
        s = e["s"]
        hint = F.lit(False)
        for h in LISTING_HINTS:
            hint = hint | s.contains(h)
        return F.coalesce((e["kind"] == "string") & F.lower(s).contains("mercadolibre") & hint, F.lit(False))

    df = df.withColumn("_hit", F.get(F.filter(F.col("_keyed"), looks_like_listing), 0))
    chosen = (F.when(~need_scan, F.col("_alias"))
              .when(F.col("_hit").isNotNull(), F.struct(F.col("_hit.key").alias("field"),
                                                        F.col("_hit.s").alias("url"))))
    return J.fence(df.withColumn("_found", chosen)
                   .withColumns({"permalink": F.col("_found.url"), "field": F.col("_found.field")})
                   .drop("_found", "_alias", "_entries", "_keyed", "_hit", "item"), "recover")


def _raw_price_parts():
    """(kind, string, number) of ``price_mxn``, or ``price`` when that is absent,
    null, 0 or ''."""
    use_pm = ~(_absent("price_mxn") | F.coalesce(_d("price_mxn") == 0, F.lit(False)))
    pick = lambda a, b: F.when(use_pm, a).otherwise(b)
    return (pick(_k("price_mxn"), _k("price")), pick(_s("price_mxn"), _s("price")),
            pick(_d("price_mxn"), _d("price")))


def gate_export(objs: DataFrame, fields: list[str] = GATE_FIELDS) -> DataFrame:
    """Add ``skip_reason`` (first failure, else null), ``price`` and helper columns.

    Order: missing permalink, invalid payload (stripped title under 3
    characters; a non-string title counts as empty), missing price (the raw
    price must be a finite number or exact decimal text, and > 0), invalid
    currency (missing or '' means MXN; upper-cased, unstripped, must be MXN).
    Later steps need more ``fields``: ``KEY_FIELDS`` for keys, ``LISTING_FIELDS`` for listings.
    """
    df = recover_permalinks(objs, fields)
    kind, text, num = _raw_price_parts()
    from_text = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    price = F.coalesce(num, F.when(is_finite(from_text), from_text))
    currency = F.when(_absent("currency"), F.lit(profile.CURRENCY)).otherwise(F.upper(_s("currency")))
    df = df.withColumns({"title": F.coalesce(strip_ws(_s("title")), F.lit("")), "_price": price,
                         "currency": currency})
    reason = (F.when(F.col("permalink").isNull() | (F.col("permalink") == ""),
                     F.lit(profile.SKIP_MISSING_PERMALINK))
              .when(F.length(F.col("title")) < 3, F.lit(profile.SKIP_INVALID_PAYLOAD))
              .when(F.col("_price").isNull() | (F.col("_price") <= 0), F.lit(profile.SKIP_MISSING_PRICE))
              .when(F.coalesce(F.col("currency") != profile.CURRENCY, F.lit(True)),
                    F.lit(profile.SKIP_INVALID_CURRENCY)))
    return J.fence(df.withColumn("skip_reason", reason)
                   .withColumn("price", F.when(F.col("skip_reason").isNull(), F.col("_price")))
                   .drop("_price"), "gate")


def _attributes_object(df: DataFrame) -> DataFrame:
    """Add ``_attrs``: attributes as a variant when an object or JSON text of one."""
    if "_attrs" in df.columns:
        return df
    parsed = F.try_parse_json(_s("attributes"))
    df = df.withColumn("_attr_text", parsed)
    df = df.withColumn("_attrs", F.when(_k("attributes") == "object", _j("attributes"))
                       .when(J.kind(F.col("_attr_text")) == "object", F.col("_attr_text")))
    return df.drop("_attr_text")


def recheck_enrichment(objs: DataFrame) -> DataFrame:
    """Add ``needs_enrichment`` by the export's laxer rule.

    False when attributes (an object or JSON text of one) hold a non-empty
    object or array under ``jsonld``, when the item's own flag is exactly the
    JSON boolean false, or when a raw price is present; true otherwise.
    """
    df = _attributes_object(typed_items(objs, RECHECK_FIELDS))
    df = df.withColumn("_jsonld", F.try_variant_get(F.col("_attrs"), "$.jsonld", "variant"))
    df = df.withColumn("_jk", J.kind(F.col("_jsonld")))
    has_jsonld = F.coalesce(F.col("_jk").isin("object", "array")
                            & ~F.to_json(F.col("_jsonld")).isin("[]", "{}"), F.lit(False))
    flag_false = F.coalesce((_k("needs_enrichment") == "boolean")
                            & ~F.try_variant_get(_j("needs_enrichment"), "$", "boolean"), F.lit(False))
    kind, _, _ = _raw_price_parts()
    price_present = kind.isNotNull() & (kind != "null")
    return (df.withColumn("needs_enrichment", ~(has_jsonld | flag_false | price_present))
            .drop("_jsonld", "_jk"))


def item_identity(gated: DataFrame) -> DataFrame:
    """Add ``channelItemId``, ``id_source``, ``itemId``, ``upId`` by the item identity rule.

    The stored IDs and key of the object are merged with those derived from
    its recovered permalink.
    """
    df = identity.add_reconciled_identity(gated, F.col("permalink"), _s("item_id"), _s("product_id"),
                                          _s("up_id"), _s("channel_item_id"), _s("id_source"))
    return J.fence(df.withColumnsRenamed({"rid_channel_item_id": "channelItemId", "rid_id_source": "id_source",
                                          "rid_item_id": "itemId", "rid_up_id": "upId"})
                   .drop("rid_product_id"), "identity")


def convert_prices(kept: DataFrame, rate_row: DataFrame, run_date: str) -> DataFrame:
    """Add ``sellPriceOriginal``, ``sellPriceUsd``, ``fxRateToUsd``, ``fxAsOfDate``, ``rate_date``.

    ``rate_row`` is the one-row output of ``fx.rate_on``.  Its single value is
    read once and becomes a literal of the plan, so no join is needed.
    ``fxAsOfDate`` is the run date even when the rate is older.
    """
    served = rate_row.first()
    rate = F.lit(served["rate"]).cast("double")
    return kept.withColumns({"sellPriceOriginal": F.col("price"),
                             "sellPriceUsd": F.bround(F.col("price") * rate, 6),
                             "fxRateToUsd": rate, "fxAsOfDate": F.lit(run_date),
                             "rate_date": F.lit(served["rate_date"]).cast("date")})


def loose_attributes(df: DataFrame) -> DataFrame:
    """Add ``image``, ``condition``, ``brand``, ``rating``, ``reviewsCount``, ``attributes_json``."""
    df = _attributes_object(df)
    df = df.withColumn("_pics_parsed", F.try_parse_json(_s("pictures")))
    first_of = lambda arr: F.try_variant_get(arr, "$[0]", "string")
    image = (F.when(_k("pictures") == "array", first_of(_j("pictures")))
             .when(_s("pictures") != "",
                   F.when(F.col("_pics_parsed").isNull(), _s("pictures"))
                    .when(J.kind(F.col("_pics_parsed")) == "array", first_of(F.col("_pics_parsed")))))
    return (df.withColumns({
        "image": image, "condition": A.nonempty(_s("condition")),
        "brand": F.coalesce(A.nonempty(_s("brand")), A.jsonld_brand(F.col("_attrs"))),
        "rating": A.rating(F.col("_attrs")), "reviewsCount": A.rating_count(F.col("_attrs")),
        "attributes_json": F.to_json(F.col("_attrs"))})
            .drop("_pics_parsed"))


def to_sell_listings(gated_kept: DataFrame, rate_row: DataFrame, run_ts: str,
                     rewrite_timestamp: bool = True) -> DataFrame:
    """Project kept items to the 24-field sell listing (plus ``seq``).

    ``rewrite_timestamp=False`` keeps ``listingTimestamp`` in ISO form, as the
    dry run shows it.
    """
    run_date = run_ts[:10]
    df = convert_prices(item_identity(gated_kept), rate_row, run_date)
    df = loose_attributes(df)
    df = df.withColumn("capturedAtUtc", default_capture_time(_s("captured_at_utc"), run_ts))
    stamp = listing_timestamp(F.col("capturedAtUtc")) if rewrite_timestamp else F.col("capturedAtUtc")
    return df.select(
        F.lit(1).alias("action"), F.lit(profile.CHANNEL).alias("channel"),
        F.lit(profile.MARKET).alias("market"), "channelItemId", "title", "sellPriceOriginal",
        F.col("currency").alias("currencyOriginal"), "sellPriceUsd", "fxRateToUsd", "fxAsOfDate",
        stamp.alias("listingTimestamp"), F.lit(None).cast("string").alias("fulfillmentType"),
        F.lit(None).cast("int").alias("shippingTimeDays"), "rating", "reviewsCount",
        F.lit(None).cast("long").alias("unifiedProductId"), "itemId", "upId", "permalink", "image",
        "condition", "brand", "capturedAtUtc", F.col("attributes_json").alias("attributes"), "seq")


def export_candidates(gated: DataFrame) -> DataFrame:
    """Kept items with the store key ``(channel, market, channelItemId)``."""
    kept = item_identity(gated.filter(F.col("skip_reason").isNull()))
    return kept.withColumns({"channel": F.lit(profile.CHANNEL), "market": F.lit(profile.MARKET)})


def stored_keys(store: DataFrame) -> DataFrame:
    return store.select("channel", "market", "channelItemId").filter(
        F.col("channelItemId").isNotNull()).distinct()


def new_listings(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Candidates whose key is not stored under the same channel and market.

    The whole store counts.  Duplicate candidates within the batch are all kept.
    """
    return candidates.join(stored_keys(store), ["channel", "market", "channelItemId"], "left_anti")


def export_summary(objs: DataFrame, gated: DataFrame, new: DataFrame, store: DataFrame) -> DataFrame:
    """One row: items, existing_count, new_count, skipped and skips per reason.

    ``gated`` is read once: every row gets its key and a stored flag from one
    left join to the stored keys, and one small aggregate per skip reason
    (null for kept rows) carries all counts.  ``objs`` and ``new`` are the
    inputs ``gated`` and its new listings came from; the counts are derived
    from ``gated`` directly, so neither is evaluated again.
    """
    keys = ["channel", "market", "channelItemId"]
    mine = store.filter((F.col("channel") == profile.CHANNEL) & (F.col("market") == profile.MARKET)
                        & F.col("channelItemId").isNotNull() & (F.col("channelItemId") != ""))
    stored = stored_keys(store).withColumn("_stored", F.lit(True))
    keyed = (item_identity(gated).select("skip_reason", "channelItemId")
             .withColumns({"channel": F.lit(profile.CHANNEL), "market": F.lit(profile.MARKET)}))
    flagged = keyed.join(stored, keys, "left")
    per_reason = flagged.groupBy(F.col("skip_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("skip_reason").isNull() & F.col("_stored").isNull()).alias("new_n"))
    existing = mine.agg(F.count_distinct("channelItemId").alias("n")).select(
        F.lit(True).alias("is_store"), F.lit(None).cast("string").alias("reason"), "n",
        F.lit(0).cast("long").alias("new_n"))
    parts = per_reason.select(F.lit(False).alias("is_store"), "reason", "n", "new_n").unionByName(existing)
    rows = ~F.col("is_store")
    total = lambda cond, c: F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("long")
    return parts.agg(
        total(rows, "n").alias("items"), total(F.col("is_store"), "n").alias("existing_count"),
        total(rows, "new_n").alias("new_count"), total(rows & F.col("reason").isNotNull(), "n").alias("skipped"),
        F.map_from_entries(F.coalesce(F.collect_list(F.when(rows & F.col("reason").isNotNull(), F.struct(
            "reason", F.col("n").cast("long")))), F.array())).alias("skips"))


def preview_export(gated: DataFrame, rate_row: DataFrame, run_ts: str, first: int = 2) -> DataFrame:
    """Dry run: the first ``first`` listings by ``seq``, totals and every skip, writing nothing.

    Rows have ``kind`` 'totals', 'listing' (with the listing as JSON text) or
    'skip' (with seq, reason and permalink).
    """
    listings = to_sell_listings(gated.filter(F.col("skip_reason").isNull()), rate_row, run_ts,
                                rewrite_timestamp=False)
    head = listings.orderBy("seq").limit(first).select(
        F.lit("listing").alias("kind"), "seq", F.lit(None).cast("string").alias("reason"),
        "permalink", F.to_json(F.struct(*[c for c in listings.columns if c != "seq"])).alias("listing"))
    skips = gated.filter(F.col("skip_reason").isNotNull()).select(
        F.lit("skip").alias("kind"), "seq", F.col("skip_reason").alias("reason"), "permalink",
        F.lit(None).cast("string").alias("listing"))
    totals = gated.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("skip_reason").isNull()).alias("exportable"),
                       F.count_if(F.col("skip_reason").isNotNull()).alias("skipped"))
    totals_row = totals.select(
        F.lit("totals").alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("permalink"),
        F.to_json(F.struct("total", "exportable", "skipped")).alias("listing"))
    return totals_row.unionByName(head).unionByName(skips)
