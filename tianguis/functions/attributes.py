"""Product attributes read from an item's own fields and its JSON-LD block."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tianguis.functions import jsonvals as J

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def jsonld_brand(attrs: Column) -> Column:
    """``attributes.jsonld.brand`` when a string, or its ``name`` when an object."""
    brand = F.try_variant_get(attrs, "$.jsonld.brand", "variant")
    name = F.try_variant_get(brand, "$.name", "variant")
    return F.coalesce(J.as_string(brand), F.when(J.kind(brand) == "object", J.as_string(name)))


def rating(attrs: Column) -> Column:
    """``aggregateRating.ratingValue`` under JSON-LD, a number or numeric text, to 2 places."""
    raw = F.try_variant_get(attrs, "$.jsonld.aggregateRating.ratingValue", "variant")
    return F.bround(J.number_or_numeric_text(raw), 2)


def rating_count(attrs: Column) -> Column:
    """``aggregateRating.ratingCount``: numbers truncate toward zero; text must be an integer."""
    raw = F.try_variant_get(attrs, "$.jsonld.aggregateRating.ratingCount", "variant")
    num = J.as_number(raw)
    text = J.as_string(raw)
    return F.coalesce(
        F.when(num.isNotNull(), F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num))).cast("long"),
        F.when(text.rlike(INTEGER_TEXT), text.try_cast("long")))


def parsed_attributes(text: Column) -> Column:
    """The ``attributes`` JSON text as a variant when it holds an object, else null."""
    parsed = F.try_parse_json(text)
    return F.when(J.kind(parsed) == "object", parsed)


def first_image(pictures: Column) -> Column:
    """First picture of a typed picture list; null when the list is null or empty."""
    return F.get(pictures, 0)


def nonempty(col: Column) -> Column:
    return F.when(col != "", col)
