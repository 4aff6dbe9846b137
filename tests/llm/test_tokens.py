"""Packing, alignment and their vocabularies against the tokenizers' own results and brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tradeflow.llm import alignment, packing, vocabularies
from tradeflow.llm.vocabularies import PieceVocabulary, WordVocabulary, byte_of_sign, read_vocabulary

TEXTS = [None, "", " ", "It's a THING, isn't it?", "don't  we'll\n\n99 x'something!'s", "Äpfel und Öl — „gut“", "中文 é ÇA İ",
         "<|endoftext|> in a text", "<s> a </s>", "mark ▁ inside", "tab\tand \x00 nul", "x" * 5000, "a b " * 3000]


def _frame(spark, texts=TEXTS):
    rows = [(k, text, 1, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, block string")


def _library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_ids_equal_the_tokenizer():
    draw, coder, library = random.Random(8), WordVocabulary(read_vocabulary("word_bpe_49k.json")), _library("word_bpe_49k.json")
    parts = ["a", "B", "'s", "'S", "é", "É", "ß", "İ", "²", "½", " ", "\xa0", "\xad", "\n", "<|endoftext|>", "<|", "</w>", "99", "Σ", "中",
             "̀", "\x1c", "'", "re", "'LL", "!", "ɏ", "Ⱥ", "\x00", "—", " "]
    for text in [t or "" for t in TEXTS] + ["".join(draw.choices(parts, k=draw.randrange(9))) for _ in range(5000)]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def _fitted(lengths, size):
    """Fill of every window when pieces are put one by one into the tightest that takes them."""
    windows = []
    for length in sorted(lengths, reverse=True):
        room = [(size - used, k) for k, used in enumerate(windows) if size - used >= length]
        if room:
            windows[min(room)[1]] += length
        else:
            windows.append(length)
    return sorted(windows)


def test_planned_windows_equal_fitting_piece_by_piece():
    draw = random.Random(2)
    for _ in range(300):
        size = draw.choice([1, 8, 13, 64])
        lengths = [draw.randint(1, size) for _ in range(draw.randrange(90))]
        taken = Counter()
        for length, first, last, window, per_window, begin in packing.plan(Counter(lengths), size):
            for k in range(last - first):
                at = begin + k % per_window * length
                taken.update((window + k // per_window, t) for t in range(at, at + length))
        assert all(n == 1 for n in taken.values())
        assert sorted(Counter(w for w, _ in taken).values()) == _fitted(lengths, size)


def test_packed_pieces_hold_every_token_once(spark):
    library, size = _library("word_bpe_49k.json"), 64
    rows = packing.pack(_frame(spark).repartition(3), read_vocabulary("word_bpe_49k.json"), size).collect()
    texts, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(texts.setdefault(r.doc_id, []))
        texts[r.doc_id] += ids
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in enumerate(TEXTS):
        assert texts[k] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(r.doc_tokens == len(texts[r.doc_id]) for r in rows)
    for places in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    assert sorted(sum(n for _, n in w) for w in windows.values()) == _fitted([r.length for r in rows], size)
    assert packing.pack(_frame(spark).limit(0), read_vocabulary("word_bpe_49k.json")).count() == 0


def test_sequences_are_filled_up_except_at_a_power_of_two(spark):
    def ids(*values):
        return np.array(values, "<u4").tobytes()

    pieces = spark.createDataFrame([(1, 2, 1, ids(7)), (1, 0, 2, ids(5, 6)), (2, 0, 2, ids(8, 9)), (3, 0, 5, ids(1, 2, 3, 4, 5))],
                                   "sequence_id long, offset long, length long, token_ids binary")
    got = {r.sequence_id: (r.used, np.frombuffer(r.token_ids, "<u4").tolist()) for r in packing.sequences(pieces, 5).collect()}
    assert got == {1: (3, [5, 6, 7, 0, 0]), 2: (2, [8, 9]), 3: (5, [1, 2, 3, 4, 5])}


def test_alignment_equals_a_comparison_byte_by_byte(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 20_000)
    draw = random.Random(6)
    texts = TEXTS + [" ".join(draw.choice(["the", "naïve", "tokenisation", "of", "Wörter,", "x1", "🙂"]) for _ in range(30)) for _ in range(40)]
    library, pieces = _library("byte_bpe_50k.json"), PieceVocabulary(read_vocabulary("piece_bpe_32k.model"))
    library.encode_special_tokens = True
    signs = byte_of_sign()
    spelt = {i: bytes(map(signs.get, t)) for t, i in library.get_vocab().items() if t != "<|endoftext|>"}
    counts, want = Counter(), {}
    for doc, text in enumerate(texts):
        data = f" {text}".encode()
        a, b = library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode([text or ""])[0].tolist()
        if not text or b"".join(pieces.entries[i] for i in b) != data:
            a = b = []
        at_a = [k for k, i in enumerate(a) for _ in spelt[i]]
        at_b = [k for k, i in enumerate(b) for _ in pieces.entries[i]]
        links = sorted(set(zip(at_a, at_b)))
        groups, from_a, from_b = [], 0, 0
        for k, (i, j) in enumerate(zip(at_a, at_b)):
            if k + 1 == len(at_a) or (at_a[k + 1] != i and at_b[k + 1] != j):
                groups.append(",".join(map(str, a[from_a:i + 1])) + "|" + ",".join(map(str, b[from_b:j + 1])))
                from_a, from_b = i + 1, j + 1
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        want[doc] = (len(a), len(b), groups, pairs)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    got = alignment.align(_frame(spark, texts).repartition(2), read_vocabulary("byte_bpe_50k.json"),
                          read_vocabulary("piece_bpe_32k.model")).collect()
    assert len(got) == len(texts)
    for r in got:
        n_a, n_b, groups, pairs = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(groups), len(pairs), ";".join(groups))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs))
    assert want[9][0] == 0 and want[3][0] > 0  # the mark that stands for a space cannot be spelt
    assert alignment.align(_frame(spark).limit(0), read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model")).count() == 0


def test_remembered_words_change_no_tokens(monkeypatch):
    monkeypatch.setattr(vocabularies, "WORD_MEMORY", 50)
    pieces = PieceVocabulary(read_vocabulary("piece_bpe_32k.model"))
    texts = [*(t or "" for t in TEXTS), "a  b", " a", "a ", " ", "a\n b\t c", "x▁ y", "long " * 500, "w" * 300]
    for part in (texts, texts[::-1], []):
        want = pieces._coder.encode(part, num_threads=1)
        assert [ids.tolist() for ids in pieces.encode(part)] == want
