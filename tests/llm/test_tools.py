"""Tool calls: links, order, argument checks and canonical JSON on made-up records."""

import json

from rowmill.llm import tools

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after array<string>"
RESULTS = "conv_id long, turn long, call_id string, content string"
FIELDS = "name string, fields array<struct<name:string,type:string,required:boolean>>"


def test_links_order_and_errors(spark):
    # Calls and results made up for the test.
    calls = [
        (1, 1, "c", "add", '{"b": 2, "a": 1.50}', ["b"]),
        (1, 3, "b", "add", '{ "a":"x" , "z":null}', ["a", "missing"]),
        (1, 5, "a", "add", "no json", []),
        (1, 7, "p", "other", "{}", ["q"]),
        (1, 7, "q", "add", '{"a": 2.5}', ["p"]),
        (2, 1, "a", "add", '{"a": 0.5}', None),
        (2, 1, None, "add", None, None),
    ]
    results = [(1, 2, "c", "three"), (1, 9, "c", "late"), (1, 4, "b", None), (3, 1, "a", "alone"), (2, 2, None, "n")]
    schemas = spark.createDataFrame([("add", [("a", "DECIMAL", True), ("b", "BIGINT", False)])], FIELDS)
    calls, results = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS)
    got = {(r.conv_id, r.call_id, r.status): r for r in tools.link_tool_calls(calls, results, schemas).collect()}
    assert len(got) == 9
    order = sorted((r.position, r.call_id, r.step) for r in got.values() if r.conv_id == 1)
    assert order[:3] == [(1, "a", 0), (2, "b", 1), (3, "c", 2)] and {o[1] for o in order[3:]} == {"p", "q"}
    assert got[1, "a", "unanswered"].errors == ["arguments are no JSON object"]
    assert got[1, "b", "linked"].errors == ["unknown z", "wrong type of a"]
    assert got[1, "p", "circular"].errors == ["unknown tool"]
    assert got[3, "a", "orphan"].errors == [] and (2, None, "unanswered") in got and (2, None, "orphan") in got
    record = got[1, "c", "linked"].record
    assert record == '{"arguments":{"a":1.5,"b":2},"call_id":"c","errors":[],"name":"add","result":"three","status":"linked"}'
    assert all(list(json.loads(r.record)) == sorted(json.loads(r.record)) for r in got.values())
    assert tools.link_tool_calls(calls.where("false"), results.where("false"), schemas).count() == 0
