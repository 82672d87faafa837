"""Chat messages with tool calls, linked, checked and serialised.

Calls and their results arrive as rows of their own, in any order.  They are
joined by call id, ordered so that no call comes before one whose result it
uses, checked against the schema of their tool, and written as canonical
JSON: keys sorted, no spaces, one spelling for every value.

Only SQL functions are used.  The output has one row per message with keys
that sort a conversation, so a conversation of any length never has to fit
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.session import checkpointed

CALL = ["conv_id", "call_id"]


def _json_type(value: Column) -> Column:
    """The JSON schema type of a variant value."""
    sql = F.schema_of_variant(value)
    return (
        F.when(sql.startswith("OBJECT"), "object")
        .when(sql.startswith("ARRAY"), "array")
        .when(sql == "STRING", "string")
        .when(sql == "BOOLEAN", "boolean")
        .when(sql == "BIGINT", "integer")
        .when(sql == "VOID", "null")
        .otherwise("number")
    )


def argument_faults(arguments: Column, properties: Column, required: Column) -> Column:
    """What is wrong with the arguments of a call, as sorted texts.

    ``properties`` maps the names a tool takes to JSON types, ``required``
    lists those that must be there.  An integer is also a number.
    """
    fields = F.from_json(arguments, "map<string,variant>")
    given = F.transform(
        F.map_entries(fields),
        lambda e: F.struct(e["key"].alias("name"), _json_type(e["value"]).alias("is"), F.try_element_at(properties, e["key"]).alias("wanted")),
    )
    unknown = F.transform(F.filter(given, lambda g: g["wanted"].isNull()), lambda g: F.concat(F.lit("unknown "), g["name"]))
    fits = lambda g: (g["is"] == g["wanted"]) | ((g["is"] == "integer") & (g["wanted"] == "number"))
    wrong = F.transform(F.filter(given, lambda g: ~fits(g)), lambda g: F.concat(g["name"], F.lit(" is no "), g["wanted"]))
    missing = F.transform(F.array_except(required, F.map_keys(fields)), lambda name: F.concat(F.lit("missing "), name))
    return (
        F.when(properties.isNull(), F.array(F.lit("unknown tool")))
        .when(fields.isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(F.array_sort(F.concat(missing, unknown, wrong)))
    )


def call_steps(calls: DataFrame) -> DataFrame:
    """The topological step of each call: (conv_id, call_id, step).

    A call that uses no other has step 0, others come one after the last call
    they use.  Each round settles the calls whose used calls are all settled.
    Calls in a circle, and those that use them, never are: their step is null.
    """
    calls = calls.select(*CALL, "uses")
    uses = calls.select(*CALL, F.explode(F.array_distinct("uses")).alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    uses = checkpointed(uses.join(known, ["conv_id", "used"]))
    settled = checkpointed(calls.select(*CALL).join(uses, CALL, "left_anti").withColumn("step", F.lit(0)))
    steps, left = settled, uses
    while not left.isEmpty():
        before = steps.select("conv_id", F.col("call_id").alias("used"), "step")
        ready = (
            left.join(before, ["conv_id", "used"], "left")
            .groupBy(*CALL)
            .agg((F.max("step") + 1).alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
            .where("open = 0")
            .drop("open")
        )
        ready = checkpointed(ready)
        if ready.isEmpty():
            break
        steps = checkpointed(steps.union(ready))
        left = checkpointed(left.join(ready.select(*CALL), CALL, "left_anti"))
    return calls.select(*CALL).join(steps, CALL, "left")


def _numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` with an id, those that share one numbered from 1 in the given order.

    ``shared`` says whether there are several, ``first`` is true for the first
    one and otherwise null, so that no other row joins on it.
    """
    same_id = Window.partitionBy(*CALL).orderBy(*order)
    numbered = rows.where("conv_id is not null and call_id is not null").select(
        "*", F.row_number().over(same_id).alias("number"), F.lead(F.lit(True), 1, False).over(same_id).alias("more")
    )
    first = F.when(F.col("number") == 1, True).alias("first")
    return numbered.select("*", (F.col("more") | (F.col("number") > 1)).alias("shared"), first).drop("more")


def _without_id(rows: DataFrame) -> DataFrame:
    """The other ``rows``, with the same columns."""
    return rows.where("conv_id is null or call_id is null").select(
        "*", F.lit(None).cast("int").alias("number"), F.lit(False).alias("shared"), F.lit(None).cast("boolean").alias("first")
    )


def _call_keys(calls: DataFrame) -> DataFrame:
    """Calls as ``call_steps`` takes them, with ids of their own for repeats.

    A used id means the first call that has it.
    """
    uses = F.transform("uses", lambda used: F.concat(F.lit("1:"), used))
    return calls.select("conv_id", F.concat_ws(":", "number", "call_id").alias("call_id"), uses.alias("uses"))


def format_tool_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON text for each message, call and result.

    ``messages``: conv_id, turn, role, text.  ``calls``: conv_id, turn,
    call_id, tool, arguments (JSON text), uses (ids of calls whose results it
    needs).  ``results``: conv_id, call_id, content.  ``tools``, a table of
    bounded size: tool, properties (map of names to JSON types), required.

    Returns conv_id, turn, step, call_id, number, kind (message, call or
    result), faults and json.  Ordered by turn, step, call_id, number and
    kind, the rows of a conversation are its transcript; a message sorts
    before the calls of its turn, a call before its result.

    Calls that share an id are numbered from the earliest turn on, results
    that share one by their text, and all have the fault ``repeated id``.
    Only the first call and the first result are linked.  Calls without a
    linked result and results without a linked call have a fault that says so.
    Null roles and texts are left out of the JSON.  Calls and results without
    an id can't be linked: each keeps its row and a fault.
    """
    calls = calls.select(*CALL, "turn", "tool", "arguments", "uses")
    own = checkpointed(_numbered(calls, "turn", "tool", "arguments", "uses"))
    steps = call_steps(_call_keys(own)).select(
        "conv_id", F.substring_index("call_id", ":", 1).cast("int").alias("number"), F.expr("substr(call_id, instr(call_id, ':') + 1)").alias("call_id"), "step"
    )
    results = results.select(*CALL, "content")
    answers = _numbered(results, F.col("content").asc_nulls_last()).unionByName(_without_id(results))
    answers = answers.select(*CALL, "first", "content", F.col("number").alias("answer_number"), F.col("shared").alias("answer_shared"))
    linked = (
        own.join(steps, [*CALL, "number"])
        .unionByName(_without_id(calls).withColumn("step", F.lit(0)))
        .join(answers, [*CALL, "first"], "full")
        .join(F.broadcast(tools.groupBy("tool").agg(F.first("properties").alias("properties"), F.first("required").alias("required"))), "tool", "left")
    )
    fault = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    is_call, is_answer = F.col("shared").isNotNull(), F.col("answer_shared").isNotNull()
    call = F.struct(
        F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
    )
    call_row = F.struct(
        F.lit("call").alias("kind"),
        F.concat(
            argument_faults(F.col("arguments"), F.col("properties"), F.col("required")),
            fault(F.col("shared"), "repeated id"),
            fault(F.col("call_id").isNull(), "no id"),
            fault(is_call & F.col("step").isNull(), "uses itself"),
            fault(~is_answer, "no result"),
        ).alias("faults"),
        F.to_json(F.struct(F.lit("assistant").alias("role"), F.array(call).alias("tool_calls"))).alias("json"),
    )
    answer_row = F.struct(
        F.lit("result").alias("kind"),
        F.concat(fault(F.col("answer_shared"), "repeated id"), fault(~is_call, "no call")).alias("faults"),
        F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"))).alias("json"),
    )
    rows = F.filter(F.array(F.when(is_call, call_row), F.when(is_answer, answer_row)), lambda row: row.isNotNull())
    order = ["conv_id", F.col("turn").cast("long").alias("turn"), F.col("step").cast("int").alias("step"), "call_id", F.coalesce("number", "answer_number").alias("number")]
    spoken = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.lit(-1).alias("step"), F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("int").alias("number"),
        F.lit("message").alias("kind"), F.array().cast("array<string>").alias("faults"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
    )
    return spoken.unionByName(linked.select(*order, F.explode(rows).alias("row")).select("conv_id", "turn", "step", "call_id", "number", "row.*"))
