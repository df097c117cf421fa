"""Stage-output documents: JSON that one pipeline stage hands to the next.

A document may arrive wrapped in a Markdown code fence (with or without a
``json`` tag); the fence is removed first.  Then:

* blank or absent: no rows (an absent output means empty);
* an object with an ``items`` or ``errors`` array: one item row per element of
  the first and one error row per element of the second;
* any other object: one item row (a bare item);
* an array: one item row per object element, an error row for other elements;
* anything else, or text that is not JSON: one error row.

All of it is native JSON/VARIANT work; rows come out with the document key,
their index and either the item's JSON text or an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions.jsonvals import kind
from tianguis.functions.text import strip_ws

FENCE_OPEN = r"^```(?:json)?\s*\n?"
FENCE_CLOSE = r"\n?```\s*$"


def strip_fence(text):
    s = strip_ws(text)
    s = F.regexp_replace(s, FENCE_OPEN, "")
    s = F.regexp_replace(s, FENCE_CLOSE, "")
    return strip_ws(s)


def unpack(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, index, kind ('item' or 'error'), item (JSON text), error`` rows of every document."""
    body = strip_fence(F.col(text))
    v = F.try_parse_json(body)
    k = kind(v)
    items = F.try_variant_get(v, "$.items", "array<variant>")
    errors = F.try_variant_get(v, "$.errors", "array<variant>")
    members = F.try_variant_get(v, "$", "array<variant>")
    entry_t = "array<struct<kind: string, item: string, error: string>>"
    item_entry = lambda m: F.when(kind(m) == "object", F.struct(
        F.lit("item").alias("kind"), F.to_json(m).alias("item"), F.lit(None).cast("string").alias("error"))
    ).otherwise(F.struct(F.lit("error").alias("kind"), F.lit(None).cast("string").alias("item"),
                         F.concat(F.lit("not an object: "), F.to_json(m)).alias("error")))
    error_entry = lambda m: F.struct(F.lit("error").alias("kind"), F.lit(None).cast("string").alias("item"),
                                     F.when(kind(m) == "string", F.try_variant_get(m, "$", "string"))
                                     .otherwise(F.to_json(m)).alias("error"))
    one_error = lambda msg: F.array(F.struct(F.lit("error").alias("kind"),
                                             F.lit(None).cast("string").alias("item"), msg.alias("error")))
    entries = (F.when(F.col(text).isNull() | (body == ""), F.array().cast(entry_t))
               .when(v.isNull(), one_error(F.lit("malformed JSON")).cast(entry_t))
               .when((k == "object") & (items.isNotNull() | errors.isNotNull()),
                     F.concat(F.transform(F.coalesce(items, F.array().cast("array<variant>")), item_entry).cast(entry_t),
                              F.transform(F.coalesce(errors, F.array().cast("array<variant>")), error_entry)
                              .cast(entry_t)))
               .when(k == "object", F.array(item_entry(v)).cast(entry_t))
               .when(k == "array", F.transform(members, item_entry).cast(entry_t))
               .otherwise(one_error(F.concat(F.lit("not an object: "), F.to_json(v))).cast(entry_t)))
    return (docs.select(key, F.posexplode(entries).alias("index", "e"))
            .select(key, "index", "e.kind", "e.item", "e.error"))
