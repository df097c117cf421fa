"""Listing identity: IDs derived from a URL and the stable channel item key.

Three rule sets exist and they are deliberately different:

* ``add_listing_ids`` (cards): unified, catalog, dashed, bare, then the
  ``wid`` query parameter; case-sensitive.
* ``url_key`` (tables that only have URLs): catalog before unified, the
  export's case rules, no ``wid``.
* ``add_reconciled_identity`` (items): trusts a stored key with a known
  source, otherwise stored IDs, otherwise the URL with the export's case rules.

The DataFrame helpers add their columns in small steps: every pattern is
matched once into its own column and later steps only read those columns,
which keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.functions.text import blank_to_null, regex_group

KEY_SOURCES = ["product_id", "up_id", "item_id", "hash"]


def sha1_hex(col: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of ``col``."""
    return F.sha1(col.cast("binary"))


def _wid_value(url: Column) -> Column:
    """First non-blank ``wid`` query value of ``url``, percent-decoded."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    raw = regex_group(query, r"(?:^|&)wid=([^&]+)")
    return F.coalesce(F.try_url_decode(raw), raw)


def add_listing_ids(df: DataFrame, url: str = "permalink", prefix: str = "") -> DataFrame:
    """Add ``item_id, product_id, up_id, is_catalog, is_unified`` of a card URL.

    Patterns search the whole URL and the first hit wins: unified, catalog,
    dashed, bare, then ``wid``.  At most one ID is set.
    """
    u = F.col(url)
    df = df.select("*",
                   regex_group(u, profile.UNIFIED_ID_PATTERN).alias("_up"),
                   regex_group(u, profile.CATALOG_ID_PATTERN).alias("_cat"),
                   regex_group(u, profile.DASHED_ITEM_PATTERN).alias("_dash"),
                   regex_group(u, profile.BARE_ITEM_PATTERN).alias("_bare"),
                   _wid_value(u).alias("_wid"))
    up, cat = F.col("_up"), F.col("_cat")
    wid_item = F.when(F.col("_wid").rlike(r"^" + profile.ITEM_PREFIX + r"[0-9]{6}"), F.col("_wid"))
    item = (F.when(up.isNotNull() | cat.isNotNull(), F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.concat(F.lit(profile.ITEM_PREFIX), F.col("_dash")), F.col("_bare"),
                                  wid_item)))
    df = df.select("*", item.alias(prefix + "item_id"),
                   F.when(up.isNull(), cat).alias(prefix + "product_id"),
                   up.alias(prefix + "up_id"),
                   (up.isNull() & cat.isNotNull()).alias(prefix + "is_catalog"),
                   up.isNotNull().alias(prefix + "is_unified"))
    return df.drop("_up", "_cat", "_dash", "_bare", "_wid")


def channel_key(product_id: Column, up_id: Column, item_id: Column, url: Column) -> Column:
    """Struct ``(channel_item_id, id_source)``: product, unified, item, else SHA-1.

    An empty or null URL with no ID gives ``("", "hash")``.
    """
    key = F.coalesce(product_id, up_id, item_id,
                     F.when(url.isNotNull() & (url != ""), sha1_hex(url)), F.lit(""))
    source = (F.when(product_id.isNotNull(), F.lit("product_id"))
              .when(up_id.isNotNull(), F.lit("up_id"))
              .when(item_id.isNotNull(), F.lit("item_id"))
              .otherwise(F.lit("hash")))
    return F.struct(key.alias("channel_item_id"), source.alias("id_source"))


def add_listing_keys(df: DataFrame, url: str = "permalink") -> DataFrame:
    """Add the card identity columns and ``channel_item_id, id_source``."""
    df = add_listing_ids(df, url)
    key = channel_key(F.col("product_id"), F.col("up_id"), F.col("item_id"), F.col(url))
    return df.withColumn("_key", key).select(
        "*", F.col("_key.channel_item_id").alias("channel_item_id"),
        F.col("_key.id_source").alias("id_source")).drop("_key")


def url_key(url: Column) -> Column:
    """Key of a bare URL: catalog, unified, dashed, bare, else SHA-1; '' when empty."""
    dashed = regex_group(url, profile.DASHED_ITEM_PATTERN)
    return F.when(url.isNull() | (url == ""), F.lit("")).otherwise(F.coalesce(
        regex_group(url, "(?i)" + profile.CATALOG_ID_PATTERN),
        regex_group(url, "(?i)" + profile.UNIFIED_ID_PATTERN),
        F.concat(F.lit(profile.ITEM_PREFIX), dashed),
        regex_group(url, "(?i)" + profile.BARE_ITEM_PATTERN),
        sha1_hex(url)))


def add_reconciled_identity(df: DataFrame, permalink: Column, item_id: Column, product_id: Column,
                            up_id: Column, channel_item_id: Column, id_source: Column) -> DataFrame:
    """Add ``channel_item_id, id_source, item_id, product_id, up_id`` (prefixed ``rid_``).

    Stored values are stripped; empty counts as null.  A stored key whose source
    is null or one of ``KEY_SOURCES`` is kept (a null source becomes ``hash``).
    Otherwise the stored IDs are used; only when all three are null is one
    derived from the permalink (unified, catalog, dashed, bare, with the
    export's case rules).
    """
    df = df.select("*",
                   F.coalesce(blank_to_null(permalink), F.lit("")).alias("_url"),
                   blank_to_null(item_id).alias("_s_item"), blank_to_null(product_id).alias("_s_prod"),
                   blank_to_null(up_id).alias("_s_up"), blank_to_null(channel_item_id).alias("_s_key"),
                   F.coalesce(blank_to_null(id_source), F.lit("hash")).alias("_s_src"))
    url = F.col("_url")
    derive = (F.col("_s_item").isNull() & F.col("_s_prod").isNull() & F.col("_s_up").isNull() & (url != ""))
    df = df.select("*", derive.alias("_derive"),
                   F.when(derive, regex_group(url, "(?i)" + profile.UNIFIED_ID_PATTERN)).alias("_d_up"),
                   F.when(derive, regex_group(url, "(?i)" + profile.CATALOG_ID_PATTERN)).alias("_d_cat"),
                   F.when(derive, regex_group(url, profile.DASHED_ITEM_PATTERN)).alias("_d_dash"),
                   F.when(derive, regex_group(url, "(?i)" + profile.BARE_ITEM_PATTERN)).alias("_d_bare"))
    d_up, d_cat = F.col("_d_up"), F.col("_d_cat")
    d_item = F.when(d_up.isNull() & d_cat.isNull(), F.coalesce(
        F.concat(F.lit(profile.ITEM_PREFIX), F.col("_d_dash")), F.col("_d_bare")))
    drv = F.col("_derive")
    df = df.select("*",
                   F.when(drv, d_item).otherwise(F.col("_s_item")).alias("rid_item_id"),
                   F.when(drv, F.when(d_up.isNull(), d_cat)).otherwise(F.col("_s_prod")).alias("rid_product_id"),
                   F.when(drv, d_up).otherwise(F.col("_s_up")).alias("rid_up_id"),
                   (F.col("_s_key").isNotNull() & F.col("_s_src").isin(KEY_SOURCES)).alias("_trusted"))
    key = channel_key(F.col("rid_product_id"), F.col("rid_up_id"), F.col("rid_item_id"), url)
    df = df.withColumn("_key", key)
    trusted = F.col("_trusted")
    df = df.select("*",
                   F.when(trusted, F.col("_s_key")).otherwise(F.col("_key.channel_item_id")).alias("rid_channel_item_id"),
                   F.when(trusted, F.col("_s_src")).otherwise(F.col("_key.id_source")).alias("rid_id_source"))
    return df.drop("_url", "_s_item", "_s_prod", "_s_up", "_s_key", "_s_src", "_derive", "_d_up",
                   "_d_cat", "_d_dash", "_d_bare", "_trusted", "_key")
