"""Site profile: every site-specific constant the jobs use.

The defaults describe the Mexican marketplace (site ``MLM``).  Jobs take the
keyword lists and URL templates as parameters, so another marketplace is a new
profile, not new code.
"""

from __future__ import annotations

# Channel and market written on every sell listing.
CHANNEL = "mercadolibre"
MARKET = "MLM"
CURRENCY = "MXN"
ITEM_SOURCE = "mercadolibre_scrape"

# Host that marks a link as a marketplace link, and the listing host.
MARKET_HOST = "mercadolibre.com.mx"
LISTING_BASE = "https://listado.mercadolibre.com.mx"
SITE_BASE = "https://www.mercadolibre.com.mx"

# Category of a seller's listing where none is given.
DEFAULT_SELLER_CATEGORY = "AD"

# Listing identity patterns (Java regex syntax, ASCII digits).
UNIFIED_ID_PATTERN = r"/up/(MLMU\d+)"
CATALOG_ID_PATTERN = r"/p/(MLM\d+)"
DASHED_ITEM_PATTERN = r"/MLM-(\d{6,15})"
BARE_ITEM_PATTERN = r"(MLM\d{6,15})"
ITEM_PREFIX = "MLM"

# Business-rule keywords, matched as substrings of the lower-cased title.
REFURBISHED_KEYWORDS = ["reacondicionado", "reacondicionada"]
BUNDLE_KEYWORDS = ["de regalo", "+ airpods", "incluye airpods", "incluye airepods", "incluye regalo"]
LOCKED_KEYWORDS = ["at&t", "telcel", "solo at&t", "solo telcel", "bloqueado", "locked"]
ACCESSORY_KEYWORDS = [
    "funda", "case", "mica", "protector", "cargador", "cable",
    "auricular", "audifonos", "headset", "speaker", "bocina",
    "adaptador", "hub", "dock", "stylus", "lapiz", "pencil",
    "strap", "correa", "brazo", "mount", "soporte", "holder",
    "skin", "cover", "wraps", "film", "tempered glass",
]

# Filter reasons in the order they are tested.
REASON_MISSING_TITLE = "missing_title"
REASON_MISSING_PRICE = "missing_price"
REASON_INVALID_URL = "invalid_url"
REASON_REFURBISHED = "refurbished_not_allowed"
REASON_BUNDLE = "bundle_not_allowed"
REASON_LOCKED = "carrier_locked_not_allowed"
REASON_ACCESSORY = "accessory_only"

# Export skip reasons in the order they are tested.
SKIP_MISSING_PERMALINK = "missing_permalink"
SKIP_INVALID_PAYLOAD = "invalid_payload"
SKIP_MISSING_PRICE = "missing_price"
SKIP_INVALID_CURRENCY = "invalid_currency"

# Field names that may hold an item's URL, in the order they are tried.
PERMALINK_ALIASES = ["permalink", "url", "item_url", "detail_url"]

# Crawl request defaults.
DEFAULT_LIMITS = {
    "max_pages_per_category": 3,
    "max_sellers_per_category": 50,
    "max_pages_per_seller": 5,
    "max_items_total": 300,
}
MAX_SELLERS_TOTAL = 500
MAX_CARDS_PER_SELLER = 20

# Exchange rates: how many days back a published rate still serves.
FX_LOOKBACK_DAYS = 7

# Characters of a detail page kept as an item's raw snippet.
SNIPPET_CHARS = 2500
