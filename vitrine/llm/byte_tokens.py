"""Token ids of whole texts under a byte-level BPE tokenizer file.

The tokenizer's split pattern never joins text across the start of a run of
white space, so each word with the white space before it encodes alike
wherever it stands. Each distinct one is encoded once per Python worker.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vitrine.llm.words import TokenTable, chunk_ranges, flat_bytes, slices, sums_between

BYTE_BPE_FILE = "byte_bpe_50k.json"


def tokenizer_file(name: str = BYTE_BPE_FILE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level BPE writes for each byte:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class ByteEncoder:
    """Encodes Arrow arrays of texts; ids equal those of ``Tokenizer.encode``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_characters()
        self.marks = {c: self.tokenizer.encode(c, add_special_tokens=False).ids for c in ".,;:!?\n"}
        self.table = TokenTable(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> list:
        """Letters with at most a space before and one mark after them are plain
        words of the split pattern, which the model takes as they are."""
        tokenize, letters, marks, slow, out = self.tokenizer.model.tokenize, self.letters, self.marks, [], []
        for i, word in enumerate(words):
            text = word.decode()
            before = marks["\n"] if text[0] == "\n" else []
            after = marks.get(text[-1], [])
            core = text[bool(before) : len(text) - bool(after)]
            if core[core[:1] == " " :].isalpha():
                out.append([*before, *[t.id for t in tokenize(core.encode().decode("latin-1").translate(letters))], *after])
            else:
                slow.append(i)
                out.append(None)
        for i, e in zip(slow, self.tokenizer.encode_batch([words[i].decode() for i in slow], add_special_tokens=False)):
            out[i] = e.ids
        return out

    def _whole(self, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Texts that can't be cut: they hold a special token, or a longer run
        of white space after a byte that may end a non-ASCII space."""
        odd = np.zeros(len(bounds) - 1, dtype=bool)
        raw = data.tobytes()
        for special in self.specials:
            at = raw.find(special)
            while at >= 0:
                odd[np.searchsorted(bounds, at, side="right") - 1] = True
                at = raw.find(special, at + 1)
        inner = starts[(starts > 0) & (starts + 1 < len(data))]
        inner = inner[(data[inner - 1] >= 0x80) & (data[inner] <= 0x20) & (data[inner + 1] <= 0x20)]
        odd[np.searchsorted(bounds, inner, side="right") - 1] = True
        return np.flatnonzero(odd)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) in order, and the number of ids of each text."""
        data, bounds = flat_bytes(texts)
        ids, counts = [], []
        for first, last in slices(bounds):
            part, inner = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            starts, ends = chunk_ranges(part, inner)
            flat, sizes = self.table.lookup(part, starts, ends)
            sizes = sums_between(sizes, starts, inner)
            if len(whole := self._whole(part, inner, starts)):
                pieces = np.split(flat, np.cumsum(sizes)[:-1])
                for i in whole.tolist():
                    text = part[inner[i] : inner[i + 1]].tobytes().decode()
                    pieces[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                    sizes[i] = len(pieces[i])
                flat = np.concatenate(pieces)
            ids.append(flat)
            counts.append(sizes)
        if not counts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of this Python process, with the words it already knows."""
    return ByteEncoder(path)
