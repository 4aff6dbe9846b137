"""Licence notices in whole texts, by a positional index over rare licence words.

Every text is cut into words once, and only words of the licence templates are kept, with
their positions.  Document frequencies over the whole corpus tell which word of a template's
key phrase is rarest; each of its occurrences says where the template would begin.  The other
words of the template are then looked up at their positions relative to it, and the notice
counts only if the whole key phrase stands in place.  All of it is built-in column functions
on one row per document, and only word frequencies are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.staging import Staging

#: Phrases that name a licence family wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices by label: the usual words, and the key phrase that must be complete.
TEMPLATES = {
    "gpl-3.0": ("licensed under the gnu general public license version 3", "gnu general public license version 3"),
    "gpl-notice": ("this work is licensed under the gnu general public license", "gnu general public license"),
    "lgpl": ("licensed under the gnu lesser general public license", "gnu lesser general public license"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "apache-notice": ("licensed under the apache license", "apache license"),
    "mit-notice": ("released under the mit license", "mit license"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc 4 0"),
    "cc-by-notice": ("licensed under cc by", "cc by"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "redistribution and use in source and binary forms"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
}
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def licence_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits``: positions of words that occur in any template."""
    known = sorted({w for text, _ in TEMPLATES.values() for w in text.split()} | {w for p in PHRASES for w in p.split()})
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), _BETWEEN)
    cut = docs.select("doc_id", words.alias("words"))
    before = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    after = F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(
        w.isin(known), F.struct((i - before).alias("at"), w.alias("word")))))
    return cut.select("doc_id", (F.size("words") - before - after).cast("long").alias("n_words"), hits.alias("hits"))


def _places(phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after another."""
    def start(hit: Column, i: Column) -> Column:
        here = [hit["word"] == phrase.split()[0]]
        for k, word in enumerate(phrase.split()[1:], 1):
            after = F.get("hits", i + k)
            here += [after["word"] == word, after["at"] == hit["at"] + k]
        return F.when(_all(here), hit["at"])
    return F.array_compact(F.transform("hits", start))


def _matched(text: str, phrase: str, frequency: dict[str, int]) -> Column:
    """The largest share of a template's words found in place around a complete key phrase."""
    words, key = text.split(), phrase.split()
    anchor = min(range(len(key)), key=lambda k: (frequency.get(key[k], 0), k))
    start = next((k for k in range(len(words)) if words[k:k + len(key)] == key), None)
    if start is None:
        words, start = key, 0

    def share(hit: Column, i: Column) -> Column:
        begin = hit["at"] - start - anchor
        near = F.slice("hits", F.greatest(i - len(words), F.lit(0)) + 1, 2 * len(words) + 1)
        in_place = F.filter(near, lambda h: (h["at"] >= begin)
                            & (F.get(F.array(*map(F.lit, words)), h["at"] - begin) == h["word"]))
        keyed = F.filter(in_place, lambda h: (h["at"] >= begin + start) & (h["at"] < begin + start + len(key)))
        return F.when((hit["word"] == key[anchor]) & (F.size(keyed) == len(key)), F.size(in_place) / len(words))

    return F.coalesce(F.array_max(F.transform("hits", share)), F.lit(0.0))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``places``, ``base_labels``, ``labels`` and ``score`` of every row.

    ``places`` are the word positions of all ``PHRASES``; ``base_labels`` their families, and
    ``labels`` also those of the notices found.  ``score`` is the share of the best notice's
    words that stand in place.  Null and empty texts have no words, labels or places.
    """
    staging = Staging(docs.sparkSession, "licences")
    found = staging.keep(licence_words(docs), "words")
    seen = found.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in seen.collect()}  # one row per template word
    places = {label: _places(phrase) for phrase, label in PHRASES.items()}
    notices = {label: _matched(*template, frequency) for label, template in TEMPLATES.items()}
    frame = found.select("doc_id", "n_words", *[p.alias(f"place {k}") for k, p in places.items()],
                         *[s.alias(f"share {k}") for k, s in notices.items()])
    base = F.array_compact(F.array(*[F.when(F.size(f"`place {k}`") > 0, k) for k in places]))
    more = F.array_compact(F.array(*[F.when(F.col(f"`share {k}`") > 0, k) for k in notices]))
    return frame.select("doc_id", "n_words", F.flatten(F.array(*[f"`place {k}`" for k in places])).alias("places"),
                        F.array_sort(base).alias("base_labels"), F.array_sort(F.array_union(base, more)).alias("labels"),
                        F.greatest(*[f"`share {k}`" for k in notices]).alias("score"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and scores of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
