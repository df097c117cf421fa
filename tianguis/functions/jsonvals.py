"""Typed access to loosely typed JSON values held as VARIANT columns.

Item lines come from other stages and mix types freely: a price may be a
number or text, a flag a boolean or the string ``"false"``, attributes an
object or JSON text.  These helpers read one field of a variant and test its
JSON type without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.text import DECIMAL_TEXT, is_finite

# Leading word of schema_of_variant() to JSON type.
_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
          "VOID": "null", "BIGINT": "number", "INT": "number", "SMALLINT": "number",
          "TINYINT": "number", "DOUBLE": "number", "FLOAT": "number", "DECIMAL": "number"}


def kind(x: Column) -> Column:
    """JSON type of a variant with a single schema walk; SQL null when absent."""
    word = F.substring_index(F.substring_index(F.schema_of_variant(x), "<", 1), "(", 1)
    kind_map = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    return F.element_at(kind_map, word)


def _kind_sql(x: str) -> str:
    pairs = ", ".join(f"'{word}', '{name}'" for word, name in _KINDS.items())
    return f"element_at(map({pairs}), substring_index(substring_index(schema_of_variant({x}), '<', 1), '(', 1))"


def typed_fields(df: DataFrame, text_col: str, names: list[str], numbers: list[str], kinds: list[str],
                 prefix: str = "j") -> DataFrame:
    """Parse JSON object text once into ``{prefix}`` (a struct of VARIANT fields) and type its fields.

    Adds ``{prefix}_s_n`` (string value) for every field ``n``, ``{prefix}_k_n`` (JSON type) for those
    of ``kinds`` and ``numbers``, and ``{prefix}_d_n`` (finite number value) for those of ``numbers``.

    Repeated keys resolve to their last value.  Each step is its own small
    projection so that the generated code stays compact; the expressions are
    written as SQL text, one per column, which keeps building the plan cheap
    however many fields there are.
    """
    schema = "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"
    df = df.selectExpr("*", f"from_json(`{text_col}`, '{schema}') AS `{prefix}`")
    x = lambda n: f"`{prefix}`.`{n}`"
    k = lambda n: f"`{prefix}_k_{n}`"
    typed = [n for n in names if n in numbers or n in kinds]
    df = df.selectExpr("*", *[f"{_kind_sql(x(n))} AS {k(n)}" for n in typed])
    cols = []
    for n in names:
        is_text = f"{k(n)} = 'string'" if n in typed else f"schema_of_variant({x(n)}) = 'STRING'"
        cols.append(f"CASE WHEN {is_text} THEN try_variant_get({x(n)}, '$', 'string') END AS `{prefix}_s_{n}`")
        if n in numbers:
            num = f"try_variant_get({x(n)}, '$', 'double')"
            cols.append(f"CASE WHEN {k(n)} = 'number' AND NOT isnan({num}) AND abs({num}) < CAST('Infinity' AS DOUBLE) "
                        f"THEN {num} END AS `{prefix}_d_{n}`")
    return fence(df.selectExpr("*", *cols), prefix)


def fence(df: DataFrame, name: str = "") -> DataFrame:
    """Stop the optimizer from pushing later filters below this point.

    Later filters (and the not-null filters inferred from joins) would
    otherwise be rewritten in terms of the raw JSON text, which is then parsed
    again for every reference.  Rows pass through a one-element ``inline``
    generator: a filter on a generator's output stays above it, and pruning
    never removes a generator.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def field(v: Column, name: str) -> Column:
    """Variant value of top-level field ``name``; SQL null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_string(x: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(x) == "string", F.try_variant_get(x, "$", "string"))


def as_number(x: Column) -> Column:
    """The value as a double when it is a finite JSON number, else null."""
    d = F.when(kind(x) == "number", F.try_variant_get(x, "$", "double"))
    return F.when(is_finite(d), d)


def number_or_numeric_text(x: Column) -> Column:
    """A finite number, or text that is exactly an ASCII decimal number, as double."""
    text = as_string(x)
    from_text = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    value = F.coalesce(as_number(x), from_text)
    return F.when(is_finite(value), value)
