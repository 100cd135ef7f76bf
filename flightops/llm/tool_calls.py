"""Chat messages with tool calls as canonical JSON.

A call and its result share an identifier. They are joined by it, brought into
an order in which every result follows its call, checked against the tool's
schema, and written as JSON with sorted keys, no white space and one spelling for
each number. One row is one message, so a conversation may be of any length;
whoever writes training files sorts by the order columns.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.sources import written

# JSON types by the names that Spark gives them.
TYPES = {
    "string": "STRING", "integer": r"BIGINT|DECIMAL\(\d+,0\)", "number": "BIGINT|DOUBLE|DECIMAL|FLOAT", "boolean": "BOOLEAN",
    "array": "ARRAY", "object": "OBJECT", "null": "VOID",
}
# A JSON text cut into strings, numbers and what lies between them.
TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++'


def without_exponent(number: Column) -> Column:
    """A floating-point number's text, such as ``1.25E9`` or ``3.0``, as plain
    digits, unless these would be over 38 before or after the point."""
    parts = [F.regexp_extract(number, r"^-?(\d)\.(\d+?)0*E(-?\d+)$", n) for n in (1, 2, 3)]
    digits = F.concat(parts[0], F.regexp_replace(parts[1], "^0$", ""))
    power = parts[2].try_cast("int")
    rest = F.substr(digits, power + 2)
    large = F.concat(F.rpad(digits, power + 1, "0"), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    small = F.concat(F.lit("0."), F.lpad(digits, F.length(digits) - power - 1, "0"))
    plain = F.when((power >= 0) & (power < 38), large).when((power < 0) & (F.length(digits) - power - 1 <= 38), small)
    return F.when(number.contains("E"), F.coalesce(F.concat(F.when(number.startswith("-"), "-").otherwise(""), plain), number)).otherwise(
        F.regexp_replace(number, r"\.0$", ""))


def canonical_json(value: Column) -> Column:
    """A parsed JSON value as text: keys sorted, no white space, and one spelling
    for each number, so that 1, 1.0 and 1e0 are all ``1``."""
    text = F.to_json(value)
    spelled = F.transform(F.regexp_extract_all(text, F.lit(TOKENS), F.lit(0)), lambda token: F.when(
        token.rlike("^-?[0-9]"), without_exponent(token)).otherwise(token))
    return F.when(text.rlike(r"[0-9]\.?[0-9]*E|\.0"), F.array_join(spelled, "")).otherwise(text)


def schema_fault(value: Column, schema: dict) -> Column:
    """Why a parsed JSON value does not fit ``schema``, or NULL: ``wrong_type``,
    ``not_allowed``, ``unknown_argument`` or ``missing_argument``.

    ``schema`` is a JSON Schema of type, enum, properties, required,
    additionalProperties and items, nested as needed. Other than there, properties that are
    not listed are refused unless additionalProperties is true, and a null property
    counts as missing. A whole number is an integer however it is written.
    """
    kind, faults = F.schema_of_variant(value), []
    if "type" in schema:
        named = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        fits = kind.rlike(f"^({'|'.join(TYPES[t] for t in named)})")
        if "integer" in named:
            fits = fits | ((kind == "DOUBLE") & (F.try_variant_get(value, "$", "double") % 1 == 0))
        faults.append(F.when(~F.coalesce(fits, F.lit(False)), "wrong_type"))
    if "enum" in schema:
        allowed = [canonical_json(F.parse_json(F.lit(json.dumps(v)))) for v in schema["enum"]]
        faults.append(F.when(~canonical_json(value).isin(allowed), "not_allowed"))
    if "properties" in schema:
        properties = schema["properties"]
        found = {p: F.try_variant_get(value, f"$['{p}']", "variant") for p in properties}
        absent = {p: F.coalesce(F.schema_of_variant(v) == "VOID", F.lit(True)) for p, v in found.items()}
        if not schema.get("additionalProperties"):
            others = F.array_except(F.json_object_keys(F.to_json(value)), F.array(*map(F.lit, properties)).cast("array<string>"))
            faults.append(F.when(F.size(others) > 0, "unknown_argument"))
        faults.append(F.when(reduce(Column.__or__, (absent[p] for p in schema.get("required", [])), F.lit(False)), "missing_argument"))
        faults += [F.when(~absent[p], schema_fault(found[p], inner)) for p, inner in properties.items()]
    if "items" in schema:
        items = F.try_variant_get(value, "$", "array<variant>")
        faults.append(F.get(F.array_compact(F.transform(items, lambda item: schema_fault(item, schema["items"]))), F.lit(0)))
    return F.coalesce(*faults, F.lit(None).cast("string"))


def argument_fault(tool: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """Why a call's arguments do not fit its tool, or NULL: ``unknown_tool``,
    ``not_an_object``, or a fault by ``schema_fault``. ``tools`` gives the JSON Schema of
    each tool's arguments."""
    parsed = F.try_parse_json(arguments)
    checked = F.when(~F.coalesce(tool.isin(*tools), F.lit(False)), "unknown_tool").when(
        ~F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False)), "not_an_object")
    for name, schema in tools.items():
        checked = checked.when(tool == name, schema_fault(parsed, schema))
    return checked


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Link, order, check and write every row of ``messages``.

    ``messages`` has conv_id, turn, role, text, call_id, tool and arguments (a
    JSON text). A row with a call_id is a result if its role is ``tool`` and a
    call otherwise. Returns conv_id, order_turn, order_step and turn, which
    order a conversation; call_id; status; and json.

    A result comes at its own turn, or right after its call if it arrived before
    it. status is ``message``, a call's fault by ``argument_fault``,
    ``answered``, ``unanswered``, or for a result ``linked`` or ``orphan``. Of
    calls that repeat an identifier, the first turn counts. NULL turns come
    first, NULL texts are left out of the JSON, arguments that are no JSON stay
    as text, and repeated rows are kept.
    """
    is_result = F.col("call_id").isNotNull() & (F.coalesce("role", F.lit("")) == "tool")
    is_call = F.col("call_id").isNotNull() & ~is_result
    # Written out, so that the join can split an identifier that many messages share.
    links = written(
        messages.where(F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(
            F.min(F.when(is_call, F.coalesce("turn", F.lit(-1)))).alias("_called"), F.count_if(is_result).alias("_results")),
        "tool-calls").withColumnsRenamed({"conv_id": "_conv", "call_id": "_call"})
    linked = messages.join(links, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("call_id") == F.col("_call")), "left")
    late = is_result & F.coalesce(F.col("_called") >= F.coalesce("turn", F.lit(-1)), F.lit(False))
    status = (
        F.when(is_call, F.coalesce(argument_fault(F.col("tool"), F.col("arguments"), tools), F.when(F.col("_results") > 0, "answered").otherwise("unanswered")))
        .when(is_result, F.when(F.col("_called").isNull(), "orphan").otherwise("linked")).otherwise("message"))
    parsed = F.try_parse_json("arguments")
    # Fields in the order of their names, arguments first.
    body = F.to_json(F.struct(
        F.when(is_call & parsed.isNull(), F.col("arguments")).alias("arguments_text"),
        F.col("call_id"), F.col("text").alias("content"), F.col("role"), F.when(is_call, F.col("tool")).alias("tool")))
    body = F.when(is_call & parsed.isNotNull(), F.concat(F.lit('{"arguments":'), canonical_json(parsed), F.lit(","), F.substr(body, F.lit(2)))).otherwise(body)
    return linked.select(
        "conv_id", F.when(late, F.col("_called")).otherwise(F.col("turn")).alias("order_turn"), late.cast("int").alias("order_step"),
        "turn", "call_id", status.alias("status"), body.alias("json"))
