"""Proofs of the dataset manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tradeflow.llm import manifest

ROWS = "doc_id long, source string, text string, root string, place int"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def _path(levels, at):
    out = []
    for level in levels[:-1]:
        run = level[at // 16 * 16:at // 16 * 16 + 16]
        out.append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        at //= 16
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 40}, {None: 1, "b": 300, "ä": 17, "": 1}, {f"s{k:02}": 1 + k % 3 for k in range(20)}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows = [(1000 - k, source, f"tëxt {k % 7}" if k % 5 else None, "x", k) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    got = {(r.source, r.doc_id): r for r in manifest.prove(
        docs, manifest.row_hash("doc_id", "source", "text"), keep=("doc_id", "source")).withColumn(
            "folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()}
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    held = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in names}
    trees = {s: _tree([_leaf(*r[:3]) for r in held[s]]) for s in names}
    top = _tree([trees[s][-1][0] for s in names])
    assert len(got) == len(rows)
    for k, s in enumerate(names):
        for at, row in enumerate(held[s]):
            r = got[s, row[0]]
            assert (r.leaf, r.subroot, r.root) == (_leaf(*row[:3]), trees[s][-1][0], top[-1][0])
            assert [tuple(step) for step in r.path] == _path(trees[s], at) + _path(top, k)
            assert r.folded == r.root


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "s", "Text", None, 0) for k in range(5)] + [(None, "s", None, None, 0)] * 2, ROWS)
    proofs = manifest.prove(docs, manifest.row_hash("text"))
    folded = proofs.select("root", manifest.fold(F.lit(_leaf("text")), F.col("path")).alias("other"),
                           manifest.fold(F.col("leaf"), F.col("path")).alias("own")).collect()
    assert len(folded) == 7 and all(r.own == r.root != r.other for r in folded)
    assert manifest.prove(docs.limit(0), manifest.row_hash("text")).count() == 0
