"""Tool-call linking for chat data: calls, their results, and one canonical line for both.

Messages hold JSON. An assistant's text has ``{"tool_calls": [{"id", "name",
"arguments"}]}``, a tool's ``{"tool_call_id", "content"}``. Calls and results meet
in a join on conversation, identifier and turn. An argument ``"$id"`` stands for the
result of that call if the conversation has one; other texts may begin with ``$`` too,
such as prices. Calls of a conversation are ordered by level first: 0
without such references, else one more than the highest level referred to. Sorting
by ``conv_id, level, turn, index`` gives an order in which every call follows what
it needs. No step gathers a conversation in one task.

Identifiers may be used again, as in chats that number their calls anew each turn.
A result or reference then means the latest such call up to its turn, else the
first; calls of one turn that share an identifier get their results in order.

Defined cases: other messages, nulls and broken JSON hold no calls; every call and
every result is in a row; calls without an identifier are unanswered; results
beyond the calls they could answer have no call; calls that wait for each other
have level null; text after ``$`` that names no call is ordinary text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALLS = "tool_calls array<struct<id: string, name: string, arguments: string>>"
RESULT = "tool_call_id string, content string"
# A whole string, but not a field's name.
REFERENCE = r'"\$([^"\\]+)"(?!\s*:)'
_TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}


def _is_type(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    if isinstance(value, float) and kind == "integer":
        return value.is_integer()
    return isinstance(value, _TYPES[kind])


def schema_errors(value: object, schema: dict, path: str = "$", results: Collection[str] = ()) -> list[str]:
    """Where a JSON value breaks a schema: types, enums, bounds, required and unknown fields.

    ``results`` are identifiers of calls whose results the value may stand for as ``"$id"``.
    """
    if isinstance(value, str) and value[:1] == "$" and value[1:] in results:
        return []  # unknown until then
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_type(value, kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{path}: not one of the allowed values")
    number = isinstance(value, _TYPES["number"]) and not isinstance(value, bool)
    if number and "minimum" in schema and value < schema["minimum"]:
        found.append(f"{path}: below {schema['minimum']}")
    if number and "maximum" in schema and value > schema["maximum"]:
        found.append(f"{path}: above {schema['maximum']}")
    if isinstance(value, dict):
        fields = schema.get("properties", {})
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in fields:
                found += schema_errors(value[name], fields[name], f"{path}.{name}", results)
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [e for at, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{path}[{at}]", results)]
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, so that equal values have equal text."""
    return _escape(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _escape(text: str) -> str:
    """Half of a surrogate pair has no UTF-8 form, so it stays an escape."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _write(schemas: dict[str, dict]):
    def one(call_id, name, arguments, result, refers) -> dict:
        def line(value: object) -> str:
            return canonical({"arguments": value, "id": call_id, "name": name, "result": result})

        try:
            value = json.loads(arguments or "{}")
            written = line(value)
        except (ValueError, RecursionError):  # broken, or nested too deep
            return {"line": line(arguments), "errors": ["$: not JSON"]}
        errors = schema_errors(value, schemas[name], results=refers or ()) if name in schemas else [f"no tool {name}"]
        return {"line": written, "errors": list(map(_escape, errors))}

    def write(ids: pa.Array, names: pa.Array, arguments: pa.Array, results: pa.Array, refers: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (ids, names, arguments, results, refers)), strict=True)
        kind = pa.struct([("line", pa.string()), ("errors", pa.list_(pa.string()))])
        return pa.array([one(*row) for row in rows], kind)

    write.__annotations__ = dict.fromkeys(("ids", "names", "arguments", "results", "refers", "return"), pa.Array)
    return F.arrow_udf(write, "struct<line: string, errors: array<string>>")


def _levels(needs: DataFrame) -> DataFrame:
    """(call, needed) -> (call, level from 1); calls in a circle are left out.

    Each round settles the calls whose needs are all settled; rounds are as many as
    the longest chain of references.
    """
    settled = []
    needs = needs.checkpoint()
    while not needs.isEmpty():
        waiting = needs.select("call").distinct()
        open_calls = waiting.withColumnRenamed("call", "needed")
        blocked = needs.join(open_calls, "needed", "left_semi").select("call").distinct().checkpoint()
        ready = waiting.join(blocked, "call", "left_anti").withColumn("level", F.lit(len(settled) + 1)).checkpoint()
        if ready.isEmpty():
            break
        settled.append(ready)
        needs = needs.join(blocked, "call", "left_semi").checkpoint()
    return reduce(DataFrame.union, settled) if settled else needs.select("call", F.lit(1).alias("level")).limit(0)


def _with_call_turn(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``asked``: the turn, in a struct, of the call that a row's ``call_id`` means; null if there is none.

    That is the latest one up to the row's turn, or before it where ``earlier`` is true, else the first.
    """
    turns = calls.where("number = 1 and call_id is not null").select("conv_id", "call_id", "turn", F.struct("turn").alias("own"))
    order = F.when(F.col("own").isNotNull(), 1).when(F.col("earlier"), 0).otherwise(2)
    same = Window.partitionBy("conv_id", "call_id")
    so_far = same.orderBy(F.col("turn").asc_nulls_first(), order).rowsBetween(Window.unboundedPreceding, 0)
    asked = F.coalesce(F.max("own").over(so_far), F.min("own").over(same))
    return rows.unionByName(turns, allowMissingColumns=True).withColumn("asked", asked).where("own is null").drop("own", "earlier")


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, with its result, and per result without a call, of ``messages`` (conv_id, turn, role, text).

    ``schemas`` has each tool's JSON schema for its arguments. ``status`` is
    ``answered``, ``unanswered`` or ``no_call``; ``copies`` is the number of calls
    that share the identifier in that turn, and ``number`` the call's place among
    them; ``line`` is the canonical JSON of the call with its result.
    """
    said = messages.select("conv_id", "turn", "role", "text")
    alike = Window.partitionBy("conv_id", "call_id", "turn")
    key = F.struct("conv_id", "call_id", "turn", "number").alias("call")
    calls = (
        said.where("role = 'assistant'")
        .select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("index", "c"))
        .where("c is not null")
        .select("conv_id", F.col("c.id").alias("call_id"), "turn", "index", "c.name", "c.arguments")
        .withColumn("number", F.row_number().over(alike.orderBy("index", "name", "arguments")))
        .withColumn("copies", F.count("*").over(alike))
        .select(key, "*")
        .checkpoint()
    )
    answers = (
        said.where("role = 'tool'")
        .select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
        .where("r.tool_call_id is not null or r.content is not null")
        .select("conv_id", F.col("r.tool_call_id").alias("call_id"), "turn", F.col("r.content").alias("result"), F.lit(False).alias("earlier"))
    )
    in_order = Window.partitionBy("conv_id", "call_id", "asked").orderBy("turn", "result")
    results = (
        _with_call_turn(answers, calls)
        # Without an identifier it answers no call, so it has no number among the results of one.
        .withColumn("number", F.when(F.col("call_id").isNotNull(), F.row_number().over(in_order)))
        .select(
            F.struct("conv_id", "call_id", F.col("asked.turn").alias("turn"), "number").alias("call"),
            F.col("turn").alias("result_turn"),
            "result",
            F.lit(True).alias("has_result"),
        )
    )
    named = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))))
    refers = calls.select("call", "conv_id", "turn", F.col("call_id").alias("by"), named.alias("call_id"))
    # A call that names its own identifier means an earlier turn's.
    refers = refers.withColumn("earlier", F.col("by").eqNullSafe(F.col("call_id"))).drop("by")
    meant = _with_call_turn(refers, calls).select(
        "call", "asked", F.struct("conv_id", "call_id", F.col("asked.turn").alias("turn"), F.lit(1).alias("number")).alias("needed")
    ).checkpoint()
    needs = meant.where("asked is not null").select("call", "needed")
    waits = needs.groupBy("call").agg(F.collect_set("needed.call_id").alias("refers"))
    ordered = (
        calls.drop("conv_id", "call_id", "number")
        .withColumn("is_call", F.lit(True))
        .join(waits, "call", "left")
        .join(_levels(needs), "call", "left")
        .withColumn("level", F.when(F.col("refers").isNull(), 0).otherwise(F.col("level")))
    )
    linked = ordered.join(results, "call", "full").select("*", "call.conv_id", "call.call_id", "call.number")
    written = linked.withColumn("w", _write(schemas)("call_id", "name", "arguments", "result", "refers"))
    is_call = F.col("is_call").isNotNull()
    return written.select(
        "conv_id",
        "call_id",
        "level",
        "turn",
        "index",
        "name",
        "result_turn",
        F.when(~is_call, "no_call").when(F.col("has_result"), "answered").otherwise("unanswered").alias("status"),
        F.coalesce("copies", F.lit(0)).alias("copies"),
        (is_call & (F.size("w.errors") == 0)).alias("valid"),
        F.when(is_call, F.array_join("w.errors", "; ")).alias("errors"),
        F.col("w.line").alias("line"),
        F.when(is_call, F.col("number")).alias("number"),
    )
