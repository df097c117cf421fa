"""Business rules on cards and the enrichment flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.functions.text import contains_any, strip_ws


def filter_reason(title: Column, price: Column, url: Column, allow_refurbished: bool = False,
                  allow_bundles: bool = False, allow_locked: bool = False,
                  refurbished=None, bundles=None, locked=None, accessories=None) -> Column:
    """The first business rule a card breaks, or null.

    Rules in order: missing title (under 3 characters once stripped), missing
    price (null or <= 0), invalid URL (empty or without the marketplace name),
    then keyword rules on the lower-cased title: refurbished, bundle, carrier
    lock and accessory.  Keywords are plain substrings: no word boundaries and
    no accent folding, so ``desbloqueado`` counts as locked.
    """
    refurbished = profile.REFURBISHED_KEYWORDS if refurbished is None else refurbished
    bundles = profile.BUNDLE_KEYWORDS if bundles is None else bundles
    locked = profile.LOCKED_KEYWORDS if locked is None else locked
    accessories = profile.ACCESSORY_KEYWORDS if accessories is None else accessories
    low = F.lower(title)
    chain = (F.when(title.isNull() | (F.length(strip_ws(title)) < 3), F.lit(profile.REASON_MISSING_TITLE))
             .when(price.isNull() | (price <= 0), F.lit(profile.REASON_MISSING_PRICE))
             .when(url.isNull() | (url == "") | ~F.lower(url).contains("mercadolibre"),
                   F.lit(profile.REASON_INVALID_URL)))
    if not allow_refurbished:
        chain = chain.when(contains_any(low, refurbished), F.lit(profile.REASON_REFURBISHED))
    if not allow_bundles:
        chain = chain.when(contains_any(low, bundles), F.lit(profile.REASON_BUNDLE))
    if not allow_locked:
        chain = chain.when(contains_any(low, locked), F.lit(profile.REASON_LOCKED))
    chain = chain.when(contains_any(low, accessories), F.lit(profile.REASON_ACCESSORY))
    return chain.otherwise(F.lit(None).cast("string"))


def needs_enrichment(item_id: Column, seller_id: Column, is_catalog: Column, is_unified: Column,
                     has_jsonld: Column | None = None) -> Column:
    """True when a card or item still needs its detail page.

    Without JSON-LD, a row needs enrichment when it has no item ID, no seller,
    or a catalog or unified identity.
    """
    need = item_id.isNull() | seller_id.isNull() | is_catalog | is_unified
    if has_jsonld is not None:
        need = ~has_jsonld & need
    return need
