"""Vectors, web archives and tool calls against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import gzip
import json

import numpy as np

from tripweave.llm import tool_calls, vectors, warc


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * 0.06).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, [0.0] * 16, 0), (202, None, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [None, *rows[0][1][1:]], 0), (206, [], 0), (207, [1.0], 0)]
    links = {i: set() for i, _, _ in rows}
    usable = [(i, np.array(v, float), c) for i, v, c in rows if v and None not in v and c is not None and np.isfinite(v).all() and any(v)]
    for i, v, c in usable:
        for j, w, d in usable:
            if i != j and c == d and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    for block in (7, 2048):
        got = vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(links[i]), group[i]) for i in links}
    assert vectors.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c/ d", None), (4, "http://e/", ""), (5, "http://f/", "x\r\n\r\ny" * 200_000)]
    index = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    got = {r.record_id.split(":")[-1]: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("revisit", "urn:page:2"), "2": ("response", None), "3": ("revisit", "urn:page:4"), "4": ("response", None), "5": ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[str(i)].payload_bytes, got[str(i)].payload_digest) == (len(data), warc.payload_digest(data))
        assert got[str(i)].payload in (None, data)
    for row in index.collect():  # every record is a gzip member of its own
        with open(row.archive, "rb") as file:
            file.seek(row.offset)
            assert gzip.decompress(file.read(row.length)).startswith(b"WARC/1.1")


def test_archives_of_repeated_tasks_do_not_count(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/", "one"), (2, "http://b/", "two")], "page_id long, url string, html string")
    first = warc.archive_pages(pages, scratch)
    again = warc.archive_pages(pages, scratch)  # leaves further files in the same folder, as a repeated task does
    assert first.count() == again.count() == 2


def test_tool_calls_link_order_and_validate(spark):
    def calls(*found: dict) -> str:
        return json.dumps({"tool_calls": list(found)})

    messages = [
        (1, 0, "user", "find it"), (1, 1, "assistant", calls({"id": "b", "name": "find", "arguments": {"z": 1, "q": "é"}, "after": ["a"]}, {"id": "a", "name": "find", "arguments": {"q": 5}})),
        (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": {"y": 1, "x": [2]}})), (1, 2, "tool", json.dumps({"tool_call_id": "zz", "content": None})),
        (2, 0, "assistant", calls({"id": "a", "name": "none", "arguments": {}, "after": ["c"]}, {"id": "c", "name": "find", "arguments": {}, "after": ["a"]})),
        (2, 1, "assistant", "{not json"), (None, 1, "assistant", None),
    ]
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "z", "number", False)], "name string, parameter string, type string, required boolean")
    rows = tool_calls.link_tool_calls(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"), schemas).collect()
    got = {(r.conv_id, r.call_id): r for r in rows}
    assert {k: r.level for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "zz"): None, (2, "a"): None, (2, "c"): None}
    assert got[1, "a"].problems == ["q is integer, not string"] and got[1, "b"].problems == ["no result"] and got[1, "zz"].problems == ["no call"]
    assert got[2, "a"].problems == ["unknown tool none", "no result"] and got[2, "c"].problems == ["missing parameter q", "no result"]
    assert got[1, "a"].json == '{"arguments":{"q":5},"id":"a","name":"find","result":{"x":[2],"y":1}}'
    assert got[1, "b"].json.startswith('{"arguments":{"q":"é","z":1}')


def test_levels_of_a_long_chain_and_of_random_needs(spark):
    rng = np.random.default_rng(3)
    after = {(1, f"c{i}"): [f"c{i - 1}"] if i else None for i in range(1000)}
    after |= {(2, f"r{i}"): [f"r{j}" for j in rng.integers(0, max(i, 1), 3) if j < i] + ["absent"] for i in range(150)}
    after |= {(3, "a"): ["b"], (3, "b"): ["c"], (3, "c"): ["b"], (3, "d"): [None, "e"], (3, "e"): [], (4, "self"): ["self"]}
    want: dict[tuple, int] = {}
    for key, own in after.items():  # needs come first, except in circles
        if key[0] < 3:
            want[key] = max([want[key[0], n] + 1 for n in own or [] if n != "absent"], default=0)
    want |= {(3, "d"): 1, (3, "e"): 0}
    calls = spark.createDataFrame([(*key, own) for key, own in after.items()], "conv_id long, call_id string, after array<string>")
    got = [tuple(r) for r in tool_calls.levels(calls).collect()]
    assert len(got) == len(want) and {r[:2]: r[2] for r in got} == want
    assert tool_calls.levels(calls.limit(0)).count() == 0
