"""Linking the tool calls of conversations to their results, with built-in functions only.

Calls and results are joined by conversation and identifier, since identifiers may
restart in every conversation. A call may build on the result of an
earlier one; following those references gives each call its depth, and calls are
ordered by it. Arguments are checked against the tool's schema, and each call is
written as one canonical JSON object: keys sorted, no spare white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import Workspace

#: What the engine calls the types of JSON values, by the type names of schemas.
TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DOUBLE", "DECIMAL"), "boolean": ("BOOLEAN",),
         "array": ("ARRAY",), "object": ("OBJECT",), "null": ("VOID",)}


def call_depths(calls: DataFrame, work: Workspace) -> DataFrame:
    """Depth of every call (id, after): 0 for one that builds on no known call, null if its references form a circle.

    Each round doubles the length of the followed references, so a chain of n
    calls takes log2(n) rounds.
    """
    known = calls.select(F.col("id").alias("after"))
    state = calls.join(known, "after", "left_semi").select("id", F.col("after").alias("up"), F.lit(1).cast("long").alias("depth"))
    state = work.store(calls.select("id").join(state, "id", "left").select("id", "up", F.coalesce("depth", F.lit(0)).alias("depth")), "depths")
    most, reach = state.count(), 1
    while reach <= most and not state.where("up is not null").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = work.store(state.join(above, "up", "left").select("id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        reach *= 2
    return state.select("id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def meant_calls(uses: DataFrame, calls: DataFrame, answers: bool) -> DataFrame:
    """The call (id) that each of ``uses`` (conv_id, call_id, position, what) means, with ``what``; uses without one are left out.

    If calls share the identifier, it is the latest one before the use, or else the
    first. Answers may have the position of their call, references may not.
    """
    own = calls.select("conv_id", "call_id", "position", F.lit(1).alias("turn"), "tie", "id", F.lit(None).cast(uses.schema["what"].dataType).alias("what"))
    nothing = F.lit(None).cast("long")
    events = own.union(uses.select("conv_id", "call_id", "position", F.lit(2 if answers else 0), nothing, nothing, "what"))
    order = Window.partitionBy("conv_id", "call_id").orderBy("position", "turn", "tie", "id")
    latest = F.last("id", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("id", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return events.withColumn("id", F.coalesce(latest, first)).where("turn <> 1 and id is not null").select("id", "what", "position")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, linked with its result, ordered, validated and serialised.

    ``calls``: conv_id, call_id, position, tool, arguments (JSON text), after
    (identifier of the call in the same conversation that it builds on, or null).
    ``results``: conv_id, call_id, position, content. ``schemas``: tool, field, type, required.

    Returns conv_id, call_id, ``depth``, ``answered``, ``valid``, ``problems``
    (sorted texts), ``copies`` (calls of the conversation that share the
    identifier, each with a row and results of its own) and ``message`` (canonical JSON). Order the calls of a
    conversation by depth, then position. Rows without an identifier are left
    out, since nothing can refer to them. Arguments that are null or no JSON
    object are a problem, as are a tool without schema and circular references.
    """
    work = Workspace(calls.sparkSession, "tool-calls")
    calls = calls.where("call_id is not null").select(
        "conv_id", "call_id", "position", "tool", "arguments", "after", F.count("*").over(Window.partitionBy("conv_id", "call_id")).alias("copies"))
    calls = work.store(calls.select("*", F.xxhash64("tool", "arguments", "after").alias("tie"), F.monotonically_increasing_id().alias("id")), "calls")
    references = calls.where("after is not null").select("conv_id", F.col("after").alias("call_id"), "position", F.col("id").alias("what"))
    references = meant_calls(references, calls, answers=False).select(F.col("what").alias("id"), F.col("id").alias("after"))
    given = results.where("call_id is not null").select("conv_id", "call_id", "position", F.struct("content").alias("what"))
    answers = meant_calls(given, calls, answers=True).groupBy("id").agg(F.min(F.struct("position", "what.content")).alias("answer"))
    depths = call_depths(work.store(calls.select("id").join(references, "id", "left"), "references"), work)
    fields = F.array_sort(F.collect_set(F.struct("field", "type", "required")))
    schemas = schemas.groupBy("tool").agg(fields.alias("fields"))  # a tool has a handful of fields

    linked = (
        calls.join(answers, "id", "left").join(depths, "id").join(schemas, "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.expr("if(startswith(schema_of_variant(parsed), 'OBJECT'), transform_values(from_json(arguments, 'map<string,variant>'), (k, v) -> coalesce(schema_of_variant(v), 'VOID')), null)"))
    )
    matches = "false"
    for name, kinds in TYPES.items():
        matches += f" or (f.type = '{name}' and (" + " or ".join(f"startswith(given[f.field], '{kind}')" for kind in kinds) + "))"
    problems = F.expr(f"""array_sort(filter(concat(
        array(if(fields is null, 'unknown tool', null), if(given is null, 'arguments are no object', null), if(depth is null, 'circular reference', null)),
        if(given is null or fields is null, array(), transform(fields, f -> case
            when not map_contains_key(given, f.field) then if(f.required, concat('missing ', f.field), null)
            when not ({matches}) then concat('wrong type of ', f.field) end)),
        if(given is null or fields is null, array(), transform(array_except(map_keys(given), transform(fields, f -> f.field)), k -> concat('unknown ', k)))
    ), p -> p is not null))""")
    quoted = lambda name: F.expr(f"substring(to_json(struct({name} as v)), 6, length(to_json(struct({name} as v))) - 6)")
    message = F.concat(
        F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), F.lit("null")), F.lit(',"id":'), quoted("call_id"),
        F.lit(',"name":'), F.coalesce(quoted("tool"), F.lit("null")),
        F.lit(',"result":'), F.when(F.col("answer.content").isNull(), "null").otherwise(quoted("answer.content")), F.lit("}"))
    return linked.withColumn("problems", problems).select(
        "conv_id", "call_id", "position", "depth", F.col("answer").isNotNull().alias("answered"),
        (F.size("problems") == 0).alias("valid"), "problems", "copies", message.alias("message"))
