"""Tokenizers by their vocabulary files, built once per Python worker.

Token ids of a text are an array of integers.  Strings of special tokens inside a text are
plain text here, except where a class says otherwise.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tradeflow.llm.bpe import PIECES, Remembered, byte_of_sign

#: Stands for the end of a word in vocabulary entries.
_END = "\0"
#: Stands for a space in sentencepiece models.
_MARK = "\u2581"
#: Characters of words whose token ids a worker remembers.
WORD_MEMORY = 4_000_000
_SPACE, _LETTER, _DIGIT, _SIGN, _UNUSUAL = range(5)


def _simple_characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and small letter of each character up to U+205F.

    Latin letters and common signs are simple: composing leaves them alone and their small
    letters do not depend on their neighbours.  All else is unusual.
    """
    kinds, small = np.full(0x2060, _UNUSUAL, dtype=np.uint8), np.arange(0x2060, dtype=np.uint32)
    for c in (*b"\t\n\r ", *range(0x21, 0x7F), *range(0xA1, 0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F)):
        sign, low = chr(c), chr(c).lower()
        if len(low) == 1 and ord(low) < 0x250 or c >= 0x250:
            kinds[c] = (_SPACE if sign.isspace() else _LETTER if regex.match(r"\p{L}", sign)
                        else _DIGIT if regex.match(r"\p{N}", sign) else _SIGN)
            small[c] = ord(low)
    return kinds, small


_KINDS, _SMALL = _simple_characters()


def marked_words(text: str) -> str | None:
    """The words of ``text`` in small letters, each with an end mark; null if a character is unusual.

    A word is a run of letters, one digit, a run of signs, or an English ending such as ``'s``
    that does not follow another sign.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return ""
    if codes.max() >= len(_KINDS):
        return None
    kinds, codes = _KINDS[codes], _SMALL[codes]
    if kinds.max() == _UNUSUAL:
        return None
    ends = kinds == _DIGIT
    ends[:-1] |= kinds[1:] != kinds[:-1]
    ends[-1] = True
    for at in np.flatnonzero(codes == ord("'")).tolist():
        if at == 0 or kinds[at - 1] != _SIGN:
            ending = "".join(map(chr, codes[at + 1:at + 3]))
            size = 1 if ending[:1] in ("s", "t", "m", "d") else 2 if ending in ("re", "ve", "ll") else 0
            if size:
                ends[at:at + size], ends[at + size] = False, True
    shown = kinds != _SPACE
    codes, ends = codes[shown], ends[shown]
    out = np.zeros(len(codes) + int(ends.sum()), dtype="<u4")
    out[np.arange(len(codes)) + np.cumsum(ends) - ends] = codes
    return out.tobytes().decode("utf-32-le")


def read_vocabulary(name: str, path: str | None = None) -> bytes:
    """The file at ``path``, by default ``name`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ByteVocabulary:
    """Byte-level BPE from a JSON definition; ``entries`` holds the bytes of each id."""

    def __init__(self, definition: bytes):
        signs = byte_of_sign()
        spec = json.loads(definition)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._coder = tiktoken.Encoding("bytes", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: b for b, i in ranks.items()}
        self.entries = [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of a space and each text."""
        return [np.array(self._coder.encode_ordinary(" " + t), dtype=np.int32) for t in texts]


class PieceVocabulary:
    """A sentencepiece model; ``entries`` holds the bytes of each id, the space mark as a space."""

    def __init__(self, model: bytes):
        self._coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._coder.id_to_piece(i) for i in range(self._coder.get_piece_size())]
        self.entries = [bytes([int(p[3:-1], 16)]) if self._coder.is_byte(i) else p.replace(_MARK, " ").encode()
                        for i, p in enumerate(pieces)]
        self._joins_words = any(_MARK in p[1:] and p.strip(_MARK) for p in pieces)
        self._known: dict[str, bytes] = {}
        self._held = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, to which the model adds a space in front.

        No token joins two words, so each word is encoded once and remembered.  Texts where spaces follow
        each other, which have tokens of their own, go to the library whole.
        """
        words = [t.split(" ") for t in texts]
        whole = [self._joins_words or "" in parts or _MARK in t for t, parts in zip(texts, words)]
        if self._held > WORD_MEMORY:
            self._known, self._held = {}, 0
        new = list(set().union(*(parts for parts, odd in zip(words, whole) if not odd)).difference(self._known))
        self._held += sum(map(len, new))
        self._known.update(zip(new, (array("i", ids).tobytes() for ids in self._coder.encode(new, num_threads=1))))
        return [np.array(self._coder.encode(t), dtype=np.int32) if odd
                else np.frombuffer(b"".join(map(self._known.__getitem__, parts)), dtype=np.int32)
                for t, parts, odd in zip(texts, words, whole)]


class WordVocabulary:
    """A lower-casing BPE that drops white space and marks where words end.

    Ids are those of the tokenizers library, special tokens written out in a text included.
    Texts of simple characters are encoded at once.  No token spans a space, so others are cut
    there, and parts with unusual characters go to the library itself.
    """

    def __init__(self, definition: bytes):
        spec, signs = json.loads(definition), byte_of_sign()
        mark = spec["model"]["end_of_word_suffix"]
        self._special = [t["content"] for t in spec["added_tokens"]]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self._special:
                body = token.removesuffix(mark)
                ranks[bytes(map(signs.__getitem__, body)) + (_END.encode() if body != token else b"")] = i
        self._coder = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._library = Tokenizer.from_str(definition.decode())
        self._library.no_truncation()
        self._library.no_padding()
        self._known = Remembered(lambda part: self._simple(part) or self._unusual(part))

    def _simple(self, text: str) -> bytes | None:
        words = None if any(s in text for s in self._special) else marked_words(text)
        return None if words is None else np.array(self._coder.encode_ordinary(words), dtype="<u4").tobytes()

    def _unusual(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        found = self._simple(text)
        return b"".join(map(self._known.__getitem__, text.split(" "))) if found is None else found


@lru_cache(maxsize=4)
def vocabulary(kind: type, definition: bytes):
    """The vocabulary of a definition, built once per process."""
    return kind(definition)
