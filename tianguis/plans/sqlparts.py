"""DuckDB SQL fragments shared by the reference SQL of several jobs."""

# White space as Python's str.strip() sees it, as an RE2 character class.
WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def contains_any(expr: str, words: list[str]) -> str:
    tests = " OR ".join(f"contains({expr}, '" + w.replace("'", "''") + "')" for w in words)
    return f"({tests})"


def listing_ids_select(url: str) -> str:
    """Columns up, cat, dashed, bare, wid of a card URL (RE2 regexes)."""
    return f"""
      nullif(regexp_extract({url}, '/up/(MLMU\\d+)', 1), '') AS up,
      nullif(regexp_extract({url}, '/p/(MLM\\d+)', 1), '') AS cat,
      nullif(regexp_extract({url}, '/MLM-(\\d{{6,15}})', 1), '') AS dashed,
      nullif(regexp_extract({url}, '(MLM\\d{{6,15}})', 1), '') AS bare,
      url_decode(nullif(regexp_extract(regexp_extract({url}, '^[^?#]*\\?([^#]*)', 1),
                 '(?:^|&)wid=([^&]+)', 1), '')) AS wid"""


ITEM_ID = ("CASE WHEN up IS NULL AND cat IS NULL THEN coalesce('MLM' || dashed, bare, "
           "CASE WHEN regexp_matches(wid, '^MLM[0-9]{6}') THEN wid END) END")
PRODUCT_ID = "CASE WHEN up IS NULL THEN cat END"


def reason_case(title: str, price: str, url: str, refurbished, bundles, locked, accessories) -> str:
    low = f"lower({title})"
    return f"""CASE
      WHEN {title} IS NULL OR length({strip(title)}) < 3 THEN 'missing_title'
      WHEN {price} IS NULL OR {price} <= 0 THEN 'missing_price'
      WHEN {url} IS NULL OR {url} = '' OR NOT contains(lower({url}), 'mercadolibre') THEN 'invalid_url'
      WHEN {contains_any(low, refurbished)} THEN 'refurbished_not_allowed'
      WHEN {contains_any(low, bundles)} THEN 'bundle_not_allowed'
      WHEN {contains_any(low, locked)} THEN 'carrier_locked_not_allowed'
      WHEN {contains_any(low, accessories)} THEN 'accessory_only'
    END"""
