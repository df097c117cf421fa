"""NDJSON item lines: classify every line and keep the JSON objects as items.

A line is ``blank`` (empty or white space), ``malformed`` (not exactly one
complete JSON value once stripped; code fences and truncated lines land
here), ``object`` or ``other`` (array, string, number, null).  Nothing is
dropped silently: non-object lines go to a rejects table with their status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions.jsonvals import fence
from tianguis.functions.text import strip_ws


def parse_lines(lines: DataFrame, text_col: str = "json") -> DataFrame:
    """Add ``status``, ``item`` (stripped object text) and ``v`` (the object as VARIANT).

    Repeated keys resolve to their last value (the session setting
    ``spark.sql.variant.allowDuplicateKeys`` must be on, see ``session.configure``).
    Each step is its own named column: the parse is referenced by several
    branches, and a named column is computed once where an inlined expression
    would be evaluated in every branch.
    """
    df = lines.withColumn("_stripped", strip_ws(F.col(text_col)))
    df = df.withColumn("_parsed", F.try_parse_json("_stripped"))
    # Exactly one value: wrapping the text in brackets must give a one-element array.
    df = df.withColumn("_single", F.json_array_length(F.concat(F.lit("["), F.col("_stripped"), F.lit("]"))) == 1)
    df = df.withColumn("_shape", F.schema_of_variant("_parsed"))
    status = (F.when(F.col(text_col).isNull() | (F.col("_stripped") == ""), F.lit("blank"))
              .when(F.col("_parsed").isNull() | ~F.coalesce(F.col("_single"), F.lit(False)), F.lit("malformed"))
              .when(F.col("_shape").startswith("OBJECT"), F.lit("object"))
              .otherwise(F.lit("other")))
    df = df.withColumn("status", status)
    return (df.withColumn("item", F.when(F.col("status") == "object", F.col("_stripped")))
            .withColumn("v", F.when(F.col("status") == "object", F.col("_parsed")))
            .drop("_stripped", "_parsed", "_single", "_shape"))


def read_items(lines: DataFrame) -> DataFrame:
    """One row per line: ``seq``, ``status`` and ``item`` (object text or null)."""
    return parse_lines(lines).select("seq", "status", "item")


def object_items(lines: DataFrame) -> DataFrame:
    """Object lines only, with ``seq``, ``item`` text and ``v`` variant."""
    parsed = fence(parse_lines(lines).select("seq", "status", "item", "v"), "lines")
    return parsed.filter(F.col("status") == "object").select("seq", "item", "v")


def read_text_lines(spark, path: str) -> DataFrame:
    """Read NDJSON files as ``(seq, json)`` lines.

    Text files carry no write sequence, so ``seq`` is an id derived from the file name and
    the place where the line is read.  It is unique within a run, but neither in line order
    nor the same again when Spark splits the files differently.
    """
    raw = spark.read.text(path).withColumn("file", F.input_file_name())
    return raw.select(F.xxhash64("file", F.monotonically_increasing_id()).alias("seq"),
                      F.col("value").alias("json"))


def split_items(parsed: DataFrame, items_path: str, rejects_path: str) -> None:
    """Write the object lines of :func:`read_items` as the item table and all others as rejects."""
    parsed.filter(F.col("status") == "object").select("seq", "item").write.parquet(items_path)
    parsed.filter(F.col("status") != "object").select("seq", "status").write.parquet(rejects_path)
