"""Link tool calls to their results and write both as canonical JSON.

Calls and results meet in a hash join on conversation, call identifier and how
often the conversation has used that identifier so far: a result belongs to the
latest call before it. A call may use earlier results by naming their calls,
``{"$result": "<id>"}``; its step is one more than the highest step it uses, so
running calls by step is a topological order. Arguments are checked against each
tool's schema. What does not fit together is returned too, with what is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.sources.tables import store_once

#: JSON kinds that a schema may ask for, and the types under which Spark reports them.
KINDS = {"string": "STRING", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}

#: Where a call, and a result, of unknown turn stand: no link is ruled out.
FIRST, LAST = -(2**63), 2**63 - 1

#: For each tool, its arguments: kind, and whether the call needs it.
Schemas = dict[str, dict[str, tuple[str, bool]]]


def argument_errors(arguments: Column, name: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments (JSON text), as sorted messages."""
    value = F.try_parse_json(arguments)
    given = F.map_keys(F.from_json(arguments, "map<string,string>"))
    errors = F.array(F.lit("unknown tool"))
    for tool, fields in schemas.items():
        found = []
        for field, (kind, needed) in sorted(fields.items()):
            own = F.schema_of_variant(F.try_variant_get(value, f"$['{field}']", "variant"))
            reference = F.try_variant_get(value, f"$['{field}']['$result']", "string").isNotNull()
            absent = F.when(F.lit(needed), F.lit(f"missing {field}"))
            found.append(F.when(own.isNull() | (own == "VOID"), absent).when(~own.rlike(f"^({KINDS[kind]})$") & ~reference, F.lit(f"{field} is no {kind}")))
        known = F.array(*[F.lit(f) for f in sorted(fields)]).cast("array<string>")
        extra = F.transform(F.array_except(given, known), lambda f: F.concat(F.lit("unexpected "), f))
        errors = F.when(name == tool, F.array_sort(F.concat(F.array_compact(F.array(*found)), extra))).otherwise(errors)
    return F.when(given.isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(errors)


def call_uses(calls: DataFrame) -> DataFrame:
    """``number, used``: which call uses the result of which.

    An identifier means the latest call that has it, up to the turn of the call
    that names it; a call that names its own means one of an earlier turn, or
    else itself.
    """
    names = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]*)"'), F.lit(1)))
    uses = calls.select("conv_id", "at", F.col("number").alias("user"), F.col("call_id").alias("own"), F.explode(names).alias("call_id"))
    itself = F.col("own").eqNullSafe(F.col("call_id"))
    uses = uses.select("conv_id", "call_id", "at", "user", F.when(itself, F.col("user")).alias("otherwise"), F.when(itself, 0).otherwise(2).alias("kind"))
    known = calls.where("call_id is not null").select("conv_id", "call_id", "at", F.lit(1).alias("kind"), "nth", "number")
    so_far = Window.partitionBy("conv_id", "call_id").orderBy("at", "kind", "nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    used = F.coalesce(F.last("number", ignorenulls=True).over(so_far), "otherwise")
    return known.unionByName(uses, allowMissingColumns=True).withColumn("used", used).where("user is not null and used is not null").select(F.col("user").alias("number"), "used")


def call_steps(calls: DataFrame) -> DataFrame:
    """``number, step``; calls in a circle, or that use one, have no row.

    Each round places the calls whose uses are all placed, so there are as many
    rounds as the longest chain has calls. A use of an unknown call does not
    hold a call back.
    """
    edges = store_once(call_uses(calls), "call-uses")
    placed = store_once(calls.select("number").join(edges, "number", "left_anti").withColumn("step", F.lit(0)), "call-steps")
    while edges.take(1):
        checked = edges.join(placed.withColumnRenamed("number", "used"), "used", "left")
        ready = checked.groupBy("number").agg((F.max("step") + 1).alias("step"), F.count_if(F.col("step").isNull()).alias("open")).where("open = 0").drop("open")
        ready = store_once(ready, "call-steps")
        if not ready.take(1):
            break
        placed = placed.unionByName(ready)
        edges = store_once(edges.join(ready, "number", "left_anti"), "call-uses")
    return placed


def calls_and_results(messages: DataFrame) -> DataFrame:
    """All calls (``kind`` 0) and results (1), each with a ``number`` of its own.

    ``nth`` counts the calls with the same identifier up to the row, so a result
    belongs to the call with its ``nth``; ``first`` tells whether it is the first
    that does.
    """
    calls = messages.where("role = 'assistant'").select("conv_id", "turn", F.posexplode("calls").alias("place", "call"))
    calls = calls.select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), "call.name", "call.arguments", F.lit(0).alias("kind"), F.coalesce("turn", F.lit(FIRST)).alias("at"))
    results = messages.where("role = 'tool'").select("conv_id", "turn", "call_id", "text", F.lit(1).alias("kind"), F.coalesce("turn", F.lit(LAST)).alias("at"))
    order = Window.partitionBy("conv_id", "call_id").orderBy("at", "kind", "place", "name", "arguments", "text")
    nth = F.count_if(F.col("kind") == 0).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.col("call_id").isNotNull() & F.lag("kind").over(order).eqNullSafe(0)
    rows = calls.unionByName(results, allowMissingColumns=True).withColumns({"nth": nth, "first": first})
    return store_once(rows.withColumn("number", F.monotonically_increasing_id()), "tool-calls")


def linked_conversations(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per message and per tool call, each with its canonical JSON.

    ``messages`` has ``conv_id, turn, role, text``, ``calls`` (structs of ``id, name,
    arguments``) and, for role ``tool``, ``call_id``. The first result of a call goes
    into the call's row; results without a call before them and further results
    have rows of their own. Sorting by ``turn, step, call_id`` gives the training
    order. ``errors`` is empty for valid rows; it names wrong arguments, calls
    without identifier or result, identifiers used before in the conversation,
    results that belong nowhere, and missing texts. ``step`` is null for calls that
    use each other in a circle. Repeated rows count once. Canonical JSON has
    sorted keys, no white space and no null members.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "calls", "call_id").distinct()
    rows = calls_and_results(messages)
    calls = rows.where("kind = 0").drop("text")
    answers = rows.where("kind = 1 and first").select("conv_id", "call_id", "nth", F.struct("text").alias("result"))
    linked = calls.join(answers.hint("shuffle_hash"), ["conv_id", "call_id", "nth"], "left").join(call_steps(calls), "number", "left")
    record = F.struct(
        F.struct(F.col("call_id").alias("id"), "name", F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.to_json(F.struct("arguments")))).alias("arguments")).alias("call"),
        F.col("result.text").alias("result"),
    )
    wrong_link = notes_where(
        (F.col("call_id").isNull(), "no identifier"),
        (F.col("call_id").isNotNull() & (F.col("nth") > 1), "repeated identifier"),
        (F.col("result").isNull(), "no result"),
        (F.col("result").isNotNull() & F.col("result.text").isNull(), "result without text"),
    )
    errors = F.concat(argument_errors(F.col("arguments"), F.col("name"), schemas), wrong_link)
    called = linked.select("conv_id", "turn", "step", "call_id", "name", F.col("result").isNotNull().alias("answered"), errors.alias("errors"), canonical(record).alias("json"))
    no_text = (F.col("text").isNull(), "no text")
    no_call = F.col("call_id").isNull() | (F.col("nth") == 0)
    said = messages.where("role is distinct from 'tool'").select("conv_id", "turn", F.lit(None).cast("string").alias("call_id"), "role", "text", notes_where(no_text).alias("errors"))
    left = rows.where("kind = 1 and not first").select("conv_id", "turn", "call_id", F.lit("tool").alias("role"), "text", notes_where((no_call, "no call"), (~no_call, "repeated result"), no_text).alias("errors"))
    spoken = said.unionByName(left).select(
        "conv_id", "turn", F.lit(-1).alias("step"), "call_id", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("boolean").alias("answered"), "errors", canonical(F.struct("role", F.col("text").alias("content"))).alias("json"),
    )
    return spoken.unionByName(called)


def notes_where(*cases: tuple[Column, str]) -> Column:
    """The notes whose conditions hold."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(note)) for condition, note in cases]))


def canonical(record: Column) -> Column:
    """JSON with sorted keys: parsed objects keep theirs in order."""
    return F.to_json(F.parse_json(F.to_json(record)))
