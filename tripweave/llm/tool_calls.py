"""Link the tool calls of conversations to their results, order them, check their arguments, and write them as canonical JSON.

Messages are rows of ``conv_id, turn, role, text``. An assistant message with calls is JSON:
``{"tool_calls": [{"id", "name", "arguments": {...}, "after": [ids]}]}``, where ``after`` names calls of
the same conversation whose results it needs. A tool message is JSON: ``{"tool_call_id", "content"}``.
Any other text is an ordinary message and is passed over.

Calls and results meet in a hash join on conversation and identifier. Levels follow from joins too: a call
without needs has level 0, any other is one above the highest it needs. No step gathers a conversation,
so one conversation may hold any share of the rows. Canonical JSON has sorted keys and no spaces.

A repeated identifier counts once, at its first turn; a repeated result too. A call without a result, a result
without a call, unknown tools and null fields are reported as problems. Calls that need each other in a circle have no level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.common import stored
from tripweave.sources.sinks import small_side

CALLS = "tool_calls array<struct<id: string, name: string, arguments: variant, after: array<string>>>"
RESULT = "tool_call_id string, content variant"
KEY = ["conv_id", "call_id"]


def calls_of(messages: DataFrame) -> DataFrame:
    """``conv_id, call_id, turn, name, arguments, after`` of every call."""
    found = messages.where("role = 'assistant'").select("conv_id", "turn", F.explode(F.from_json("text", CALLS)["tool_calls"]).alias("call"))
    rows = found.select("conv_id", "turn", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.to_json("call.arguments").alias("arguments"), F.col("call.after").alias("after"))
    first = F.min(F.struct(F.coalesce("turn", F.lit(2**62)).alias("at"), "turn", "name", "arguments", "after")).alias("c")
    return rows.where("call_id is not null and conv_id is not null").groupBy(*KEY).agg(first).select(*KEY, "c.turn", "c.name", "c.arguments", "c.after")


def results_of(messages: DataFrame) -> DataFrame:
    """``conv_id, call_id, result_turn, result`` of every tool message."""
    rows = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
    rows = rows.select("conv_id", F.col("r.tool_call_id").alias("call_id"), "turn", F.to_json("r.content").alias("content"))
    first = F.min(F.struct(F.coalesce("turn", F.lit(2**62)).alias("at"), "turn", "content")).alias("r")
    return rows.where("call_id is not null and conv_id is not null").groupBy(*KEY).agg(first).select(*KEY, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("result"))


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: the length of the longest chain of needs below each call. Calls that need a circle have none.

    Steps of 1, 2, 4 and so on needs are joined from the steps half as long. A level then is the sum of the longest steps that can follow each
    other, so the number of rounds grows with the logarithm of the longest chain.
    """
    keys = calls.select(*KEY)
    most = keys.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    needs = calls.select(*KEY, F.explode("after").alias("need")).join(keys.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi")
    steps = [stored(needs.select(*KEY, "need").distinct(), "calls-steps")]
    # A chain as long as its conversation has calls must return to one of them.
    while 2 ** (len(steps) - 1) < most and not steps[-1].isEmpty():
        on = steps[-1].select("conv_id", F.col("call_id").alias("need"), F.col("need").alias("next"))
        steps.append(stored(steps[-1].join(on, ["conv_id", "need"]).select(*KEY, F.col("next").alias("need")).distinct(), "calls-steps"))
    at = keys.join(steps.pop().select(*KEY).distinct(), KEY, "left_anti").select(*KEY, F.col("call_id").alias("at"), F.lit(0).alias("level"))
    for i in range(len(steps) - 1, -1, -1):
        ahead = at.join(steps[i].select("conv_id", F.col("call_id").alias("at"), "need"), ["conv_id", "at"]).select(*KEY, F.col("need").alias("at"), (F.col("level") + 2**i).alias("level"))
        ahead = stored(ahead.distinct(), "calls-ahead")
        at = stored(at.join(ahead.select(*KEY).distinct(), KEY, "left_anti").select(*KEY, "at", "level").unionByName(ahead), "calls-levels")
    return at.select(*KEY, "level").distinct()


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, call_id, problems`` of calls whose arguments break their tool's schema.

    ``schemas`` has a row for each parameter of each tool: ``name, parameter, type, required``, with the JSON types
    string, number, integer, boolean, object and array.
    """
    given = calls.select(*KEY, "name", F.explode(F.from_json("arguments", "map<string, variant>")).alias("parameter", "content")).select(
        *KEY, "name", "parameter", F.schema_of_variant("content").alias("kind"))
    json_type = (F.when(F.col("kind") == "STRING", "string").when(F.col("kind") == "BOOLEAN", "boolean").when(F.col("kind") == "BIGINT", "integer")
                 .when(F.col("kind").startswith("OBJECT"), "object").when(F.col("kind").startswith("ARRAY"), "array").when(F.col("kind") == "VOID", "null").otherwise("number"))
    given = given.select(*KEY, "name", "parameter", json_type.alias("given"))
    known = small_side(schemas.select("name", "parameter", "type", "required"))
    typed = given.join(known, ["name", "parameter"], "left")
    fits = (F.col("given") == F.col("type")) | ((F.col("type") == "number") & (F.col("given") == "integer"))
    wrong = typed.where(F.col("type").isNull() | ~fits).select(*KEY, F.when(F.col("type").isNull(), F.concat(F.lit("unknown parameter "), "parameter"))
                                                              .otherwise(F.concat("parameter", F.lit(" is "), "given", F.lit(", not "), "type")).alias("problem"))
    needed = calls.select(*KEY, "name").join(known.where("required").select("name", "parameter"), "name")
    missing = needed.join(given.select(*KEY, "parameter"), [*KEY, "parameter"], "left_anti").select(*KEY, F.concat(F.lit("missing parameter "), "parameter").alias("problem"))
    no_tool = calls.join(known.select("name").distinct(), "name", "left_anti").select(*KEY, F.concat(F.lit("unknown tool "), F.coalesce("name", F.lit("null"))).alias("problem"))
    return wrong.unionByName(missing).unionByName(no_tool).groupBy(*KEY).agg(F.array_sort(F.collect_set("problem")).alias("problems"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call and each result without a call.

    ``conv_id, call_id, level, turn, result_turn, valid, problems, json``. Sorting a conversation by level, turn and call_id puts
    every call after those it needs.
    """
    calls = stored(calls_of(messages), "calls")
    rows = (calls.join(results_of(messages), KEY, "full").join(levels(calls), KEY, "left").join(argument_problems(calls, schemas), KEY, "left"))
    also = F.filter(F.array(
        F.when(F.col("turn").isNull() & F.col("name").isNull() & F.col("arguments").isNull(), "no call"), F.when(F.col("result_turn").isNull() & F.col("result").isNull(), "no result"),
        F.when(F.col("result_turn") < F.col("turn"), "result before call")), lambda x: x.isNotNull())
    problems = F.concat(F.coalesce("problems", F.array().cast("array<string>")), also)
    record = F.struct(F.expr("parse_json(arguments)").alias("arguments"), F.col("call_id").alias("id"), "name", F.expr("parse_json(result)").alias("result"))
    return rows.select(*KEY, "level", "turn", "result_turn", (F.size(problems) == 0).alias("valid"), problems.alias("problems"), F.to_json(record).alias("json"))
