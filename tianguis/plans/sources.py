"""Source-site jobs: classify every URL the crawl has seen and attach source metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.functions import site_rules
from tianguis.functions import sources as src
from tianguis.session import configure
from tianguis.sources.tables import read_table

# Tables and their URL columns that the URL inventory reads.
URL_COLUMNS = [("captures", "url"), ("raw_cards", "permalink"), ("redirects", "final_url"),
               ("scraped_items", "permalink")]


def url_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL of the crawl tables with the table it came from (``origin, url``).

    A plain union: each row is classified where it is read, with no shuffle.
    """
    configure(spark)
    parts = [read_table(spark, folder, t).select(F.lit(t).alias("origin"), F.col(c).alias("url"))
             for t, c in URL_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("url").isNotNull())


def apply_site_rules(spark: SparkSession, folder: str, rules_folder: str | None = None) -> DataFrame:
    """Site, page type, product ID and market of every link in ``product_urls``, by the table ``site_rules``.

    The rules come from ``rules_folder`` where that is given.
    """
    configure(spark)
    rules = read_table(spark, rules_folder or folder, "site_rules")
    return site_rules.apply_site_rules(read_table(spark, folder, "product_urls"), rules).drop("url")


def classify_urls(spark: SparkSession, folder: str, rules_folder: str | None = None) -> DataFrame:
    """Source site, page type and supported flag of every URL in the crawl tables.

    The sites are those built in, or those of the table ``site_rules`` in ``rules_folder``.
    """
    if rules_folder is None:
        return src.classify_urls(url_inventory(spark, folder))
    return _by_rules(spark, folder, rules_folder).select("origin", "url", F.col("site").alias("source"),
                                                         F.col("url_type").alias("page_type"), "supported")


def source_ids(spark: SparkSession, folder: str, rules_folder: str | None = None) -> DataFrame:
    """Site-specific ID or search term of every URL in the crawl tables; sites as in ``classify_urls``."""
    if rules_folder is None:
        return src.with_source_ids(url_inventory(spark, folder))
    return _by_rules(spark, folder, rules_folder).select(
        "origin", "url", F.col("site").alias("source"), F.when(F.col("source_id").isNotNull(), F.col("url_type")).alias("id_kind"), "source_id")


def _by_rules(spark: SparkSession, folder: str, rules_folder: str) -> DataFrame:
    return site_rules.apply_site_rules(url_inventory(spark, folder), read_table(spark, rules_folder, "site_rules"))


def attach_source_info(spark: SparkSession, folder: str, rules_folder: str | None = None) -> DataFrame:
    """Every scraped item with its source's metadata, market and supported flag; sites as in ``classify_urls``."""
    configure(spark)
    items = read_table(spark, folder, "scraped_items").select("seq", "source", "permalink")
    if rules_folder is None:
        return src.attach_source_info(items, spark, "source", "permalink")
    rules = read_table(spark, rules_folder, "site_rules")
    known = rules.select(F.col("site").alias("source_name"), "display_name", F.col("domain_pattern").alias("domain"), "market")
    named = items.withColumn("_name", F.lower(F.trim("source")))
    by_url = site_rules.apply_site_rules(named, rules, "permalink").select(*named.columns, "site")
    sites = [r["site"] for r in rules.select("site").collect()]
    return by_url.withColumn("_key", F.when(F.col("_name").isin(sites), F.col("_name")).otherwise(F.col("site"))) \
        .join(F.broadcast(known), F.col("_key") == F.col("source_name"), "left") \
        .select(*items.columns, *known.columns, F.col("source_name").isNotNull().alias("supported"))
