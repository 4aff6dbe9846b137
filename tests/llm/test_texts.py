"""Text operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm import bpe, licences, mixing, near_text, personal_data, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, None) for i, t in enumerate(texts)]
    # Columns whose names operators use for their own results must not disturb them.
    return (spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit(True)).withColumn("component", F.lit(7))
            .withColumn("score", F.lit("x")).withColumn("spans", F.lit(1)))


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(4)
    base = [[f"w{draw.randrange(4000)}" for _ in range(60)] for _ in range(6)]
    texts = [None, "", " \n ", "one", "ONE", "one two"]
    for k in range(240):  # copies with none to five words changed
        words = list(base[k % 6])
        for _ in range(draw.randrange(6)):
            words[draw.randrange(60)] = f"x{draw.randrange(4000)}"
        texts.append(" ".join(words))
    sets = [_shingles(t, 3) for t in texts]
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    got = {r.doc_id: r for r in near_text.near_duplicates(_docs(spark, texts), words=3, percent=85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_token_ids_equal_the_tokenizer(spark):
    draw = random.Random(5)
    signs = "abcde  \n\tthing's12.,!?éèßĀ中🙂\x1c\x85\xa0 \r\x00"
    texts = [None, "", "<|endoftext|> a<|endoftext|>", "a" * 3000 + " " * 50, "don't  we'll"]
    texts += ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(500)]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = bpe.round_trip(_docs(spark, texts), bpe.read_definition()).collect()
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == (row.text or "")


def test_personal_data_keeps_pattern_spans_and_adds_others(spark):
    texts = [None, "", "é ann@mail.example 192.0.2.1, 4111 1111 1111 1111 +1 (555) 555-0100",  # made up
             'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here', "1.2.3.999 plain words only"]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert [(s.kind, texts[2][s.start:s.end]) for s in rows[2]] == [
        ("email", "ann@mail.example"), ("ip", "192.0.2.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 555-0100")]
    assert [(s.kind, s.base, texts[3][s.start:s.end]) for s in rows[3]] == [
        ("secret", False, "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")]
    assert rows[0] == rows[1] == [] and not any(s.base for s in rows[4])
    masked = {r.doc_id: r.text for r in personal_data.redact(_docs(spark, texts)).collect()}
    assert masked[0] is None and masked[2] == "é <EMAIL> <IP>, <CARD> <PHONE>"


def test_personal_data_report_counts_and_hashes_pattern_spans(spark, tmp_path):
    texts = [None, "ann@mail.example 192.0.2.1 192.0.2.2, 4111 1111 1111 1111", "plain words"]  # made up
    _docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in personal_data.personal_data_spans(spark, str(tmp_path)).collect()}
    spans = "email:0:16,ip:17:26,ip:27:36,card:38:57"
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 2, 1, 0)
    assert rows[1].spans == spans and rows[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert all((rows[k].n_email, rows[k].spans) == (0, "") for k in (0, 2))


def test_toxicity_on_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    rows = (toxicity.toxic_documents(spark, medium_dir).where("held_out").join(labels, "doc_id")
            .where("toxic is not null").collect())
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_examples_rejects_nothing(spark):
    docs = _docs(spark, [None, "", "some words"])
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.score(docs, model).collect())


def _furthest(blocks, weights):
    """The largest distance of a source from its share, in blocks, and the sources' block numbers."""
    placed, owed, most, order = dict.fromkeys(blocks, 0), dict.fromkeys(blocks, 0.0), 0.0, {s: [] for s in blocks}
    for source, block in mixing.schedule(blocks, weights):
        placed[source] += 1
        order[source].append(block)
        free = 1.0  # of this slot; what a source no longer needs goes to the others
        while free > 1e-12 and (left := [s for s in blocks if blocks[s] - owed[s] > 1e-9]):
            total = sum(weights[s] for s in left)
            step = min(free / total, *((blocks[s] - owed[s]) / weights[s] for s in left))
            for s in left:
                owed[s] += step * weights[s]
            free -= step * total
        most = max(most, *(abs(placed[s] - owed[s]) for s in blocks))
    return most, order


def test_sources_stay_within_a_block_of_their_weights():
    sizes = {f"s{k:02}": 10_000 if k == 0 else 400 + 97 * k for k in range(20)}
    for blocks, weights in [(sizes, {s: n ** 0.5 for s, n in sizes.items()}),
                            ({"a": 3000, "b": 900, "c": 12, "d": 700}, {"a": 5, "b": 1.3, "c": 0.01, "d": 2})]:
        most, order = _furthest(blocks, weights)
        assert most < 1 + 1e-6
        assert all(order[s] == list(range(n)) for s, n in blocks.items())


def test_sources_without_weight_come_last():
    order = [s for s, _ in mixing.schedule({"a": 2, "b": 1, "c": 2}, {"a": 0, "b": 0, "c": 1})]
    assert order[:2] == ["c", "c"] and sorted(order[2:4]) == ["a", "b"] and order[4] == "a"
    assert not list(mixing.schedule({}, {}))


def test_mixing_places_every_document_once(spark):
    docs = _docs(spark, ["word " * (k % 9) for k in range(300)] + [None])
    rows = mixing.mix(docs, block=200).collect()
    assert sorted(r.doc_id for r in rows) == list(range(301))
    by_slot = {}
    for r in rows:
        by_slot.setdefault(r.slot, set()).add((r.source, r.block))
    assert all(len(blocks) == 1 for blocks in by_slot.values()) and sorted(by_slot) == list(range(len(by_slot)))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_slots_of_many_sources_do_not_overlap(spark):
    rows = [(k, "x" * 10, None, f"s{k % 1100 if k < 1100 else k % 40}", None) for k in range(1500)]
    rows = mixing.mix(spark.createDataFrame(rows, DOCS), block=10).collect()
    assert sorted(r.slot for r in rows) == list(range(1500))


def test_licences_equal_a_word_scan(spark):
    texts = [None, "", "...", "Mit License", "x MIT  license, apache-license; cc by cc BY", "éapache license",
             "Licensed under the Apache License, Version 2.0.", "gnu general public gnu general public license"]
    rows = {r.doc_id: r for r in licences.scan_licences(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [k for k in range(len(words)) for p in licences.PHRASES if words[k:k + len(p.split())] == p.split()]
        assert rows[i].n_words == len(words) and sorted(rows[i].places) == places, text
    assert rows[6].labels == ["apache", "apache-2.0", "apache-notice"] and rows[6].score == 1.0


@pytest.mark.parametrize("words", [1, 5])
def test_empty_table(spark, words):
    assert near_text.near_duplicates(_docs(spark, ["x"]).limit(0), words).count() == 0
    assert hashlib.sha256(b"").hexdigest() == hashlib.sha256(bpe.codec(bpe.read_definition()).encode("")).hexdigest()
