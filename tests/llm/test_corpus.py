"""The corpus stages on small tables."""

from __future__ import annotations

import corpus_pipeline
from tradeflow.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_encoded_documents_tell_their_place_in_the_mixture(spark, tmp_path):
    rows = [(k, "word " * (k * 701 % 4000), "en", f"s{k % 7 % 3}", None) for k in range(120)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    mixture = [r.doc_id for r in mixing.in_mixed_order(docs).collect()]
    assert mixture != sorted(mixture)
    for k, stage in enumerate((corpus_pipeline.mix_sources, corpus_pipeline.encode_texts)):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    encoded = docs.collect()
    assert [r.doc_id for r in sorted(encoded, key=lambda r: r.place)] == mixture
    assert all(r.round_trip for r in encoded)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["row_key", "row", "slot", "draw", "toxic_score", "spans", "decoded", "token_ids", "file", "at", "place"]
    texts = [None, "", "some words of a text", "SOME words of a text", "mail to someone@example.org"]  # made up
    rows = [(k, text, "en", "s", k, *[f"{k}{n}" for n in names]) for k, text in enumerate(texts)]
    spark.createDataFrame([(0, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(rows, ", ".join([DOCS, *[f"{n} string" for n in names]])).write.parquet(f"{tmp_path}/docs")
    for docs in (spark.read.parquet(f"{tmp_path}/docs"), spark.createDataFrame(rows, spark.read.parquet(f"{tmp_path}/docs").schema)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == docs.columns
            found = {r.doc_id: r for r in kept.collect()}
            assert set(found) >= {0, 1, 2, 4}
            assert all(r[n] == f"{k}{n}" for k, r in found.items() for n in names)
        assert corpus_pipeline.encode_texts(spark, docs, str(tmp_path)).count() == len(texts)


def test_documents_with_null_and_repeated_ids_pass_every_join(spark):
    one, other = " ".join(f"a{k}" for k in range(30)), " ".join(f"b{k}" for k in range(30))
    rows = [(3, one), (3, one), (None, one), (None, other), (3, "apart from the rest"), (5, None), (5, None), (None, "")]
    docs = spark.createDataFrame([(k, text, "en", "s", None) for k, text in rows], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(3, one), (None, other), (3, "apart from the rest"), (5, None), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == sorted(want, key=str)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in mixed), key=str) == sorted(rows, key=str)
    assert sorted(str(r.doc_id) for r in corpus_pipeline.encode_texts(spark, docs, "").collect()) == sorted(
        str(k) for k, _ in rows)
