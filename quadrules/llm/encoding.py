"""Token ids of whole texts, with a cache of the pieces that texts are made of."""

from __future__ import annotations

import functools
import json
import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

# Pieces kept per Python worker (about 250 bytes each) before the cache
# drops those that the texts at hand don't use.
MAX_CACHED_PIECES = 1_000_000
PIECES_PER_CALL = 2_000

_TWO_SPACES = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A word and up to three marks: a letter never shares a token with a mark after it.
_MARKED_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]{1,3})")
# Byte-level BPE writes each byte as a character: itself if it is printable in Latin-1, else
# the next one from U+0100 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_UNPRINTABLE)}


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file into little-endian unsigned 32-bit ids.

    Byte-level BPE never joins characters across a single space that has other characters
    on both sides: the space opens the next piece. Texts are therefore cut there, and each
    different piece is encoded once. Tokenizers of another kind encode each text as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each Spark task
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec.get("pre_tokenizer") or {}
        self._by_piece = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        # Added tokens of letters would be found inside words.
        added = [t["content"].strip() for t in spec.get("added_tokens") or []]
        self._words_to_model = not any(t.isalpha() for t in added)
        vocabulary = self._tokenizer.get_vocab()
        self._opens_piece = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, number in vocabulary.items():
            self._opens_piece[number] = token.startswith("Ġ")  # the byte of a space
        self._pieces: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _word(self, word: str) -> bytes:
        """The ids of a word of letters after a space, straight from the BPE model."""
        text = (" " + word).encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        ids = [t.id for t in self._model.tokenize(text)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that the cache lacks, each as it stands after a space."""
        marked = {p: m.groups() for p in pieces if (m := _MARKED_WORD.fullmatch(p))}
        new = (pieces.difference(marked) | {w for w, _ in marked.values()}).difference(self._pieces)
        marks = list({m for _, m in marked.values()}.difference(self._marks))
        self._marks.update(zip(marks, self._whole(marks), strict=True))
        if self._words_to_model:
            words = list(filter(_LATIN_WORD.fullmatch, new))
            self._pieces.update(zip(words, map(self._word, words), strict=True))
            new.difference_update(words)
        plain = [p for p in new if p and " " not in p and not p[-1].isspace()]
        for i in range(0, len(plain), PIECES_PER_CALL):
            block = plain[i : i + PIECES_PER_CALL]
            (raw,) = self._whole([" " + " ".join(block)])
            cuts = 4 * np.flatnonzero(self._opens_piece[np.frombuffer(raw, dtype="<u4")])
            ends = [*cuts[1:].tolist(), len(raw)]
            ids = [raw[a:b] for a, b in zip(cuts.tolist(), ends, strict=True)]
            self._pieces.update(zip(block, ids, strict=True))
        rest = list(new.difference(plain))
        self._pieces.update(zip(rest, self._whole([" " + p for p in rest]), strict=True))
        for p, (word, mark) in marked.items():
            self._pieces[p] = self._pieces[word] + self._marks[mark]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; none for a null or empty text."""
        texts = [t or "" for t in texts]
        if not self._by_piece:
            return self._whole(texts)
        cut = [
            _SINGLE_SPACE.split(t)
            if t[:1] == " " or t[-1:] == " " or _TWO_SPACES.search(t)
            else t.split(" ")
            for t in texts
        ]
        needed = set().union(*(c[1:] for c in cut))
        if len(self._pieces) > MAX_CACHED_PIECES:
            # What these texts share with earlier ones is likely to come again.
            self._pieces = {p: self._pieces[p] for p in needed.intersection(self._pieces)}
        self._learn(needed.difference(self._pieces))
        first = self._whole([c[0] for c in cut])
        ids_of = self._pieces.__getitem__
        return [a + b"".join(map(ids_of, c[1:])) for a, c in zip(first, cut, strict=True)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, so its cache lasts over tasks."""
    return TextEncoder(path)
