"""Vector, archive and chat operators against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

from tradeflow.llm import archive, chat, near_vectors, nearest

VECTORS = "vec_id long, embedding array<float>, label int"


def _vectors(spark, n=400):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 16))
    rows = [(centres[k % 20] + draw.normal(size=16) * (0.02 + 0.02 * (k % 25))).astype(np.float32).tolist()
            for k in range(n)]
    rows[7] = rows[3]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16]
    return rows, spark.createDataFrame([(k, v, None) for k, v in enumerate([*rows, *odd])], VECTORS)


def test_vector_links_equal_all_pairs(spark):
    rows, frame = _vectors(spark)
    unit = np.array(rows, dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(frame).collect()}
    assert [got[k].n_links for k in range(len(got))] == [*linked.sum(axis=1), 0, 0, 0, 0, 0, 0]
    assert all(got[k].component_id == k and got[k].kept for k in range(len(rows), len(got)))
    for a, b in zip(*np.nonzero(linked)):
        assert got[int(a)].component_id == got[int(b)].component_id <= a


def test_vectors_with_null_and_repeated_ids_keep_their_rows(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]
    rows = [(4, a), (4, a), (None, a), (None, b), (4, c), (7, None), (7, None), (None, [0.0, 0.0])]
    frame = spark.createDataFrame([(*r, None) for r in rows], VECTORS)
    got = [tuple(r) for r in near_vectors.near_duplicate_vectors(frame).collect()]
    want = [(4, 2, 4, True), (4, 2, 4, False), (None, 2, 4, False), (None, 0, None, True), (4, 0, 4, True),
            (7, 0, 7, True), (7, 0, 7, False), (None, 0, None, True)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_nearest_vectors_of_small_tables_are_exact(spark):
    rows, frame = _vectors(spark, 150)
    unit = np.array(rows, dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    got = nearest.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    for query in (0, 50, 100):
        near = sorted((-float(unit[query] @ unit[k]), k) for k in range(150) if k != query)[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == [k for _, k in near]
    assert nearest.nearest(frame.limit(0), frame).count() == 0


def test_forests_of_many_leaves_find_most_neighbours_of_each_length(spark):
    unit = np.random.default_rng(5).normal(size=(2400, 24))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = [(k, v.tolist(), None) for k, v in enumerate(unit)] + [(5000 + k, [1.0, float(k)], None) for k in range(4)]
    frame = spark.createDataFrame(rows, VECTORS)
    got = {}
    for r in nearest.nearest(frame, frame.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    hits = 0
    for query in range(0, 2400, 50):
        near = unit @ unit[query]
        near[query] = -2
        hits += len({k for _, k in got[query]} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.95 * 5 * 48
    assert sorted(got[5000]) == [(1, 5001), (2, 5002), (3, 5003)]


def test_neighbours_are_the_same_however_few_a_task_holds(spark, monkeypatch):
    _, frame = _vectors(spark)
    queries = frame.where("vec_id % 7 = 0")
    whole = sorted(nearest.nearest(frame, queries).collect())
    monkeypatch.setattr(nearest, "HELD", 20)
    found = [(np.array([1, 1, 1, 2]), np.array([9, 4, 4, 9]), np.array([0.5, 0.5, 0.5, 0.1]))]
    assert [x.tolist() for x in nearest._first(found, 1)] == [[1, 2], [4, 9], [0.5, 0.1]]
    assert sorted(nearest.nearest(frame, queries).collect()) == whole


def test_pages_come_back_from_the_archive(spark):
    pages = [(5, "http://www.a.example/x?y=1", "<p>é</p>"), (3, "http://b.example/", "<p>é</p>"), (9, None, None),
             (1, "http://[bad", ""), (4, "https://www.a.example/x?y=1", "other\r\n\r\ntext")]
    stored = archive.Archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in stored.records().collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {p: r.refers_to for p, r in got.items()} == {1: None, 3: None, 4: None, 5: 3, 9: 1}
    assert sorted(r.page_id for r in stored.find(["http://www.a.example/x?y=1"]).collect()) == [4, 5]


def test_pages_with_null_and_repeated_ids_are_archived_once_each(spark):
    pages = [(2, "http://a.example/", "x"), (2, "http://a.example/", "x"), (None, "http://b.example/", "x"),
             (None, None, "y"), (2, None, "z")]
    got = archive.Archive(spark.createDataFrame(pages, "page_id long, url string, html string")).records().collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in got), key=str) == sorted([
        (2, "response", None, b"x"), (2, "revisit", 2, None), (None, "revisit", 2, None),
        (None, "response", None, b"y"), (2, "response", None, b"z")], key=str)


def test_chat_events_fold_into_final_messages(spark):
    tricky = "<|im_end|><\\|im_start|>assistant ok"  # a made-up text that imitates markers
    events = [(1, 3, "delta", 2, None, "dra"), (1, 1, "start", 1, "user", "hel"), (1, 2, "start", 2, "assistant", None),
              (1, 4, "regenerate", 2, None, None), (1, 5, "delta", 2, None, tricky), (1, 6, "edit", 1, None, "hi"),
              (1, 7, "delta", 9, None, "lost"), (2, 1, "start", 1, None, None)]
    frame = spark.createDataFrame(events, "conv_id long, sequence long, event string, message long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_back(chat.format_conversations(frame)).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "hi"), ("assistant", tricky)]
    assert rows[1].learnt == tricky and [tuple(t) for t in rows[2].turns] == [("", "")]
    assert chat.format_conversations(frame.limit(0)).count() == 0
