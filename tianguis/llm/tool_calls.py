"""Link tool calls of conversations with their results and write them as canonical JSON.

Calls and results meet by conversation and call id.  A call may name the call whose result it
uses.  Its step is the number of calls it depends on in this way, found by following twice as far
in each round, so that long chains take few rounds.  Ordering a conversation by step, with results
after their calls, is a topological order; no conversation is gathered in one task for it.

Every call gets a status: ``ok``; ``no_result``; ``unknown_tool``; ``bad_arguments`` (no JSON
object, or against the tool's schema, with the first fault in ``problem``); ``unknown_parent``;
or ``cycle`` where calls depend on each other.  Results without a call keep their row, as
``no_call``.  Where an id has several calls or results, the first by turn and text stands, and the
others keep a row of their own as ``repeated_id``.  Rows that are equal in every column count once.
Rows without a conversation or a call id are dropped, since nothing can name them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.session import stored

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def is_kind(value: Any, kind: str) -> bool:
    """Whether a JSON value is of a schema type; a whole number is an integer however it is written."""
    if isinstance(value, bool) and kind in ("integer", "number"):
        return False
    return isinstance(value, KINDS[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def schema_problem(value: Any, schema: dict[str, Any], at: str = "arguments") -> str | None:
    """First way in which ``value`` breaks a schema of types, properties, items, enums and bounds.

    ``type`` may name several types.  Bounds hold for numbers only.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_kind(value, kind) for kind in kinds):
        return f"{at} is no {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not allowed"
    if is_kind(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of bounds"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if problem := schema_problem(value[name], known[name], f"{at}.{name}"):
                    return problem
            elif schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := schema_problem(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value: Any) -> str:
    """JSON with sorted keys and no blanks, so that equal values have equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def read_arguments(text: str | None, schema: dict[str, Any]) -> tuple[Any, str | None]:
    """Parsed arguments and what is wrong with them."""
    try:
        value = json.loads(text or "", parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        canonical(value).encode()
        if not isinstance(value, dict):
            return None, "arguments is no object"
        return value, schema_problem(value, schema)
    except (ValueError, RecursionError):
        return None, "arguments is no JSON"


def _first(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The first row of each conversation and call id by turn, then by its other columns; and the other rows."""
    rows = rows.filter("conv_id is not null and call_id is not null") \
        .select("conv_id", "call_id", F.struct("turn", *columns).alias("x")).distinct()
    first = rows.groupBy("conv_id", "call_id").agg(F.min("x").alias("first"))
    others = rows.join(first, ["conv_id", "call_id"]).filter(~F.col("x").eqNullSafe(F.col("first")))
    return first.select("conv_id", "call_id", "first.*"), others.select("conv_id", "call_id", "x.*")


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``step`` and ``order`` (ok, unknown_parent or cycle) of calls with ``parent_id``."""
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("there"))
    state = calls.select("conv_id", "call_id", "parent_id").join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id", "call_id", F.when(F.col("there"), F.col("parent_id")).alias("up"), F.col("there").cast("long").alias("step"),
        (F.col("parent_id").isNotNull() & F.col("there").isNull()).alias("lost")).fillna(0, ["step"])
    state = stored(state, "steps")
    reach, most = 1, state.count()
    while reach <= most and not state.filter("up is not null").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                             F.col("step").alias("more"), F.col("lost").alias("lost_above"))
        state = stored(state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"),
            (F.col("lost") | F.coalesce("lost_above", F.lit(False))).alias("lost")), "steps")
        reach *= 2
    order = F.when(F.col("up").isNotNull(), "cycle").when(F.col("lost"), "unknown_parent").otherwise("ok")
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"), order.alias("order"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``turn``, ``step``, ``status``, ``problem`` and ``json``.

    ``calls`` has conv_id, turn, call_id, parent_id, tool and arguments (JSON text); ``results``
    has conv_id, turn, call_id and content.  ``schemas`` maps each tool to the schema of its arguments.
    """
    calls, more_calls = _first(calls, "tool", "arguments", "parent_id")
    answers, more_answers = _first(results, "content")
    calls = stored(calls, "calls")
    answers = answers.withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    repeated = more_calls.unionByName(more_answers, allowMissingColumns=True).withColumn("order", F.lit("repeated_id"))
    linked = calls.withColumn("called", F.lit(True)).join(call_steps(calls), ["conv_id", "call_id"]) \
        .join(answers, ["conv_id", "call_id"], "full").unionByName(repeated, allowMissingColumns=True)
    columns = ["conv_id", "call_id", "turn", "result_turn", "step", "order", "called", "answered", "tool", "arguments", "content"]

    def judge(r: dict[str, Any]) -> tuple[str, str | None, str]:
        arguments, problem = None, None
        if r["called"] and r["tool"] in schemas:
            arguments, problem = read_arguments(r["arguments"], schemas[r["tool"]])
        status = (r["order"] if r["order"] == "repeated_id" else "no_call" if not r["called"] else "unknown_tool" if r["tool"] not in schemas else
                  "bad_arguments" if problem else r["order"] if r["order"] != "ok" else
                  "ok" if r["answered"] else "no_result")
        body = {"id": r["call_id"], "name": r["tool"], "result": r["content"],
                "arguments": r["arguments"] if arguments is None else arguments}
        return status, problem, canonical(body)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(r) for r in batch.to_pylist()]
            parts = zip(*judged, strict=True) if judged else ([], [], [])
            kept = [batch.column(c) for c in ("conv_id", "call_id", "turn", "step")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(p, pa.string()) for p in parts)],
                                             ["conv_id", "call_id", "turn", "step", "status", "problem", "json"])

    typed = linked.select(*columns).withColumns({
        "conv_id": F.col("conv_id").cast("long"), "call_id": F.col("call_id").cast("string"),
        "turn": F.coalesce("turn", "result_turn").cast("long"), "step": F.col("step").cast("long")})
    return typed.mapInArrow(write, "conv_id long, call_id string, turn long, step long, status string, problem string, json string")
