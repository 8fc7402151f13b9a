"""Formatting tool calls of conversations for training.

Calls meet their results by conversation and call id.  A call comes after
those whose results it uses.  Where calls use only results of earlier turns, the
turns already are such an order, and one join makes sure of that.  In other
conversations calls that use no result come first, then those that use only
these, and so on.  Arguments are checked against the tool's parameters, and each
call becomes one line of canonical JSON, with sorted keys and no spare spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.llm.shared_tables import stored
from rowcraft.operators.windows import number_within_group

#: Starts of the types that a JSON value has in Spark, by the types that tools declare.
JSON_TYPES = {
    "string": ["STRING"], "boolean": ["BOOLEAN"], "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"], "array": ["ARRAY"], "object": ["OBJECT"],
}


def _depths(calls: DataFrame) -> DataFrame:
    """(``conv_id``, ``call_id``, ``depth``) of the calls that can be put in order."""
    ids = (calls.filter("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy("conv_id", "call_id")
           .agg(F.min("turn").alias("turn"), (F.min("turn") == F.max("turn")).alias("one_turn")))
    used = ids.select("conv_id", F.col("call_id").alias("used"), F.col("turn").alias("used_turn"))
    uses = (calls.select("conv_id", "call_id", F.explode("uses").alias("used")).distinct()
            .join(used, ["conv_id", "used"]).join(ids, ["conv_id", "call_id"]))
    tangled = stored(uses.filter(~F.coalesce(F.col("used_turn") < F.col("turn"), F.lit(False))).select("conv_id")
                     .union(ids.filter(~F.coalesce("one_turn", F.lit(False))).select("conv_id")).distinct(), "tool_calls")
    by_turn = ids.join(tangled, "conv_id", "left_anti").select("conv_id", "call_id", "turn")
    places = number_within_group(by_turn.select("conv_id", "turn").distinct(), ["conv_id"], ["turn"], "place")
    by_turn = by_turn.join(places, ["conv_id", "turn"]).select("conv_id", "call_id", (F.col("place") - 1).cast("int").alias("depth"))
    if tangled.isEmpty():
        return by_turn
    return by_turn.union(_depths_by_use(calls.join(tangled, "conv_id", "left_semi")))


def _depths_by_use(calls: DataFrame) -> DataFrame:
    """(``conv_id``, ``call_id``, ``depth``) of calls whose turns are no order for them.

    One round for each step of the longest chain; calls in a cycle, and those
    that use them, never settle.
    """
    ids = calls.select("conv_id", "call_id").distinct()
    known = ids.withColumnRenamed("call_id", "used")
    uses = calls.select("conv_id", "call_id", F.explode("uses").alias("used")).distinct().join(known, ["conv_id", "used"])
    waiting = stored(uses, "tool_calls")
    settled = ids.join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("depth", F.lit(0))
    depth, found = 0, settled
    while not waiting.isEmpty():
        depth += 1
        ready = settled.select("conv_id", F.col("call_id").alias("used"))
        left = stored(waiting.join(ready, ["conv_id", "used"], "left_anti"), "tool_calls")
        settled = stored(waiting.select("conv_id", "call_id").distinct().join(left, ["conv_id", "call_id"], "left_anti")
                         .withColumn("depth", F.lit(depth)), "tool_calls")
        if settled.isEmpty():
            break
        found, waiting = found.union(settled), left
    return found


def _json_text(column: str) -> Column:
    """A column's value as a JSON string, or null."""
    quoted = F.regexp_extract(F.to_json(F.struct(F.col(column).cast("string").alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    return F.when(F.col(column).isNull(), "null").otherwise(quoted)


def _problems(tool: Column, parameters: Column, arguments: Column) -> Column:
    """What is wrong with a call's arguments, as a list of texts."""
    values = arguments.try_cast("map<string, variant>")
    types = F.create_map(*[x for k, v in JSON_TYPES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])

    def parameter(p: Column) -> Column:
        value = F.element_at(values, p["name"])
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        absent = value.isNull() | (kind == "VOID")
        fits = F.exists(F.coalesce(types[p["type"]], F.array(F.lit(""))), lambda t: kind.startswith(t))
        return (F.when(absent & p["required"], F.concat(F.lit("missing "), p["name"]))
                .when(~absent & ~fits, F.concat(p["name"], F.lit(" is not of type "), p["type"])))

    unknown = F.transform(F.array_sort(F.array_except(F.map_keys(values), F.transform(parameters, lambda p: p["name"]))),
                          lambda n: F.concat(F.lit("unexpected "), n))
    return (F.when(tool.isNull(), F.array(F.lit("unknown tool")))
            .when(values.isNull(), F.array(F.lit("arguments are not a JSON object")))
            .otherwise(F.concat(F.array_compact(F.transform(parameters, parameter)), unknown)))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per different call: ``conv_id``, ``depth``, ``turn``, ``call_id``, ``problems`` and ``record``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON) and ``uses`` (ids of calls whose results it needs; unknown ones are
    ignored); ``results`` has ``conv_id``, ``call_id`` and ``content``;
    ``tools`` has ``name`` and ``parameters`` (name, type, required).  Sorting
    a conversation by ``depth``, ``turn`` and ``call_id`` puts every call after
    those it uses.  ``depth`` is null for calls in a cycle or without ids.

    Fully equal calls count once.  Different calls that share an id, and calls
    without one, keep a row each, with a problem noted; those that share an id
    come after all that any of them uses, and have the same result.  Of repeated
    results or tools the least by value counts.  Calls without a result keep a null one.  Arguments that
    aren't JSON stay as text.  Other columns are ignored.
    """
    calls = calls.select("conv_id", "call_id", "turn", "name", "arguments", "uses").distinct()
    shared = calls.groupBy("conv_id", "call_id").agg(F.count("*").alias("n")).filter("n > 1")
    results = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("content"))
    tools = tools.groupBy("name").agg(F.min("parameters").alias("parameters")).withColumn("tool", F.col("name"))
    linked = (calls.join(results, ["conv_id", "call_id"], "left").join(tools, "name", "left")
              .join(_depths(calls), ["conv_id", "call_id"], "left").join(shared, ["conv_id", "call_id"], "left")
              .withColumn("_arguments", F.try_parse_json("arguments")))
    record = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("_arguments"), _json_text("arguments")),
                      F.lit(',"call_id":'), _json_text("call_id"), F.lit(',"name":'), _json_text("name"),
                      F.lit(',"result":'), _json_text("content"), F.lit("}"))
    unclear = (F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), F.array(F.lit("no id")))
               .when(F.col("n").isNotNull(), F.array(F.lit("id shared by different calls"))).otherwise(F.array()))
    return linked.select("conv_id", "depth", "turn", "call_id",
                         F.concat(unclear, _problems(F.col("tool"), F.col("parameters"), F.col("_arguments"))).alias("problems"),
                         record.alias("record"))
