"""Embedding links against brute force, and tool calls on hand-made chats. All values are made up."""

import json

import numpy as np
from pyspark.sql import functions as F

from flightops.llm import embedding_links
from flightops.llm.embedding_links import link_embeddings, similar_pairs
from flightops.llm.tool_calls import argument_fault, canonical_json, link_tool_calls

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, n_links string"


def test_rounded_products_miss_no_pair():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20, 24)).repeat(15, 0) + rng.normal(size=(300, 24)) * 0.27
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert set(zip(*similar_pairs(x, x[:90], 0.93))) == set(zip(*np.nonzero(unit @ unit[:90].T >= 0.93)))


def test_very_large_and_small_numbers_keep_their_angles():
    x = np.array([[3e200, 4e200], [3e-200, 4e-200], [4.0, -3.0]])
    assert set(zip(*similar_pairs(x, x, 0.93))) == {(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "SLOT_ROWS", 40)  # several tiles
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(12, 16)).repeat(15, 0) + rng.normal(size=(180, 16)) * 0.25).astype("f4")
    x[150:170] = x[0]
    rows = [(i, v.tolist(), i % 2 if i < 175 else None, "", "") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(500 + i, v, 0, "", "") for i, v in enumerate(odd)]
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(180)[:, None] % 2 == np.arange(180) % 2)
    linked[175:], linked[:, 175:] = False, False
    np.fill_diagonal(linked, False)
    least = np.arange(180)
    for _ in range(180):
        least = np.minimum(least, np.where(linked, least, 999).min(1))
    found = {r["vec_id"]: tuple(r)[1:] for r in link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (linked[i].sum(), least[i], least[i] == i) for i in range(180)} | {500 + i: (0, 500 + i, True) for i in range(len(odd))}
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tool_calls(spark):
    tools = {"weather": {"type": "object", "properties": {"city": {"type": "string"}, "days": {"type": "integer"}}, "required": ["city"]}}
    call = lambda conv, turn, name, arguments, tool="weather": (conv, turn, "assistant", None, name, tool, arguments, "")
    result = lambda conv, turn, name, text="fine": (conv, turn, "tool", text, name, None, None, "")
    rows = [
        (1, 0, "user", "Rain?", None, None, None, ""),
        result(1, 1, "a"), call(1, 2, "a", '{ "days": 2, "city": "Vík" }'), result(1, 3, "a"), result(1, 4, "lost"),
        call(2, 0, "b", '{"city": "Vík"}'), call(2, 1, "c", '{"days": 1}'), call(2, 2, "d", '{"city": 5}'), call(2, 3, "e", "{oops"),
        call(2, 4, "f", '{"city": "Vík", "x": 1}'), call(2, 5, "g", "{}", "unheard"), call(2, 6, "h", None), call(2, 7, "i", "[1]"),
        (None, None, None, None, None, None, None, None), call(None, None, "j", '{"city": ""}'), result(None, None, "j"),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string, call_id string, tool string, arguments string, status string"
    found = link_tool_calls(spark.createDataFrame(rows, schema), tools).collect()
    assert len(found) == len(rows)
    status = {(r["conv_id"], r["turn"]): r["status"] for r in found if r["conv_id"]}
    assert [status[1, t] for t in range(5)] == ["message", "linked", "answered", "linked", "orphan"]
    assert [status[2, t] for t in range(8)] == [
        "unanswered", "missing_argument", "wrong_type", "not_an_object", "unknown_argument", "unknown_tool", "not_an_object", "not_an_object"]
    first = sorted((r for r in found if r["conv_id"] == 1), key=lambda r: (r["order_turn"], r["order_step"], r["turn"]))
    assert [r["turn"] for r in first] == [0, 2, 1, 3, 4]  # the early result follows its call
    assert first[1]["json"] == '{"arguments":{"city":"Vík","days":2},"call_id":"a","role":"assistant","tool":"weather"}'
    assert all(json.loads(r["json"]) is not None for r in found)
    assert link_tool_calls(spark.createDataFrame([], schema), tools).count() == 0


def test_one_spelling_for_each_number(spark):
    same = [["1", "1.0", "1e0", "10E-1"], ["-12345678.9", "-1.23456789e7", "-12345678.90"], ["100000000000000000000", "1e20", "1.0E+20"],
            ["0.00001", "1e-5"], ["0.000000000000000000000000000001", "1e-30"], ["1500", "1.5e3"], ["0", "0.0", "0e5"],
            ["9007199254740993"], ["0.1", "0.10", "1e-1"], ["1.25E-40", "0.125e-39"], ["123456789.5", "1.234567895e8"]]
    # The text looks like numbers and must stay.
    texts = [(n, f'{{"z":"1.0,\\\\\\"2E5 {"1.0 " * 5000}", "a":[{x}, {{"b":{x}}}]}}') for n, spellings in enumerate(same) for x in spellings]
    found = spark.createDataFrame(texts, "n int, t string").select("n", canonical_json(F.try_parse_json("t"))).collect()
    for n, text in found:
        assert json.loads(text) == json.loads(next(t for m, t in texts if m == n))
        assert text.startswith(f'{{"a":[{same[n][0]},{{"b":{same[n][0]}}}],"z":')


def test_arguments_against_nested_schemas(spark):
    point = {"type": "object", "properties": {"x": {"type": "number"}, "unit": {"enum": ["m", "km", 1]}}, "required": ["x"]}
    tools = {"route": {"type": "object", "properties": {"stops": {"type": "array", "items": point}, "n": {"type": ["integer", "boolean"]}, "any": {}}, "required": ["stops"]},
             "free": {"type": "object"}}
    cases = {
        '{"stops": []}': None, '{"stops": [{"x": 1}, {"x": 2.5, "unit": "km"}], "n": 1.0}': None, '{"stops": [{"x": 1, "unit": 1e0}]}': None,
        '{"stops": [], "n": 1e0}': None, '{"stops": [], "n": 123456789012345678901}': None, '{"stops": [], "n": true, "any": [1, {}]}': None,
        '{"stops": [], "n": 1.5}': "wrong_type", '{"stops": [], "n": 15e-1}': "wrong_type", '{"stops": {}}': "wrong_type", '{"stops": [{"x": 1}, null]}': "wrong_type",
        '{"stops": [{"x": 1}, {"x": "1"}]}': "wrong_type", '{"stops": [{"x": 1, "unit": "mm"}]}': "not_allowed", '{"stops": [{"unit": "m"}]}': "missing_argument",
        '{"stops": null}': "missing_argument", '{"stops": [{"x": 1, "y": 1}]}': "unknown_argument", '{"stop": []}': "unknown_argument", "[]": "not_an_object", "": "not_an_object",
    }
    rows = [("route", t, fault) for t, fault in cases.items()] + [("free", '{"a": 1}', None), (None, "{}", "unknown_tool"), ("route", None, "not_an_object")]
    found = spark.createDataFrame(rows, "tool string, t string, fault string").select("t", "fault", argument_fault(F.col("tool"), F.col("t"), tools).alias("found")).collect()
    assert [(r["t"], r["found"]) for r in found] == [(r["t"], r["fault"]) for r in found]
