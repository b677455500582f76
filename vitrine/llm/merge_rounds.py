"""BPE encoding and decoding of whole texts with NumPy.

The symbols of many distinct words stand in one flat array. Each round finds
every word's lowest-ranked pair by binary search over the sorted pair keys and
merges it in all words at once. Words that have no pair left drop out.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from vitrine.llm import tables
from vitrine.llm.byte_tokens import byte_characters, tokenizer_file
from vitrine.llm.words import TokenTable, flat_bytes, slices, sums_between, word_ranges

WORD_BPE_FILE = "word_bpe_49k.json"
NO_RANK = np.iinfo(np.int64).max
# The tokenizer's split pattern, for lower-case ASCII words.
ASCII_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordBpe:
    """A BPE tokenizer file whose words end in a marked symbol. Ids and decoded
    text equal those of the tokenizers library without added special tokens;
    the library supplies Unicode normalisation and splitting of non-ASCII words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.library = Tokenizer.from_file(path)
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.specials = {t.content.encode(): i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + b")")
        letters = byte_characters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        self.last = np.array([vocab[letters[b] + end] for b in range(256)], dtype=np.int64)
        self.byte_of = {c: b for b, c in letters.items()}
        self.size = 1 + max(*vocab.values(), *self.specials.values())
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.strings = [""] * self.size
        for token, i in [*vocab.items(), *((k.decode(), i) for k, i in self.specials.items())]:
            self.strings[i] = token
        self.numbers = [str(i) for i in range(self.size)]
        self.table = TokenTable(self._encode_words)

    def _pieces(self, word: bytes) -> list[bytes]:
        if word.isascii():
            return ASCII_PIECES.findall(word.lower())
        normal = self.library.normalizer.normalize_str(word.decode())
        return [bytes(map(self.byte_of.__getitem__, p)) for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def _encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        pieces, owners, fixed = [], [], []
        for i, word in enumerate(words):
            for part in self.special_pattern.split(word) if b"<|" in word else [word]:
                if part in self.specials:
                    fixed.append((len(pieces), self.specials[part]))
                    pieces.append(b" ")
                    owners.append(i)
                elif part:
                    own = self._pieces(part)
                    pieces += own
                    owners += [i] * len(own)
        ids, sizes = self.merge(pieces)
        for at, special in fixed:
            ids[int(sizes[:at].sum())] = special
        per_word = np.bincount(np.array(owners, dtype=np.int64), weights=sizes, minlength=len(words)).astype(np.int64)
        return np.split(ids, np.cumsum(per_word)[:-1])

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and the number of ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(pieces)), lengths)
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[raw[ends - 1]]
        done_symbols, done_words = [], []
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ended = lowest == NO_RANK
            done_symbols.append(symbols[ended])
            done_words.append(word[ended])
            chosen = (rank == lowest) & ~ended
            # In a run of one repeated symbol the pairs overlap: take every second.
            run_start = chosen & ~np.concatenate(([False], chosen[:-1]))
            position = np.arange(len(chosen))
            chosen &= (position - np.maximum.accumulate(np.where(run_start, position, 0))) % 2 == 0
            symbols = np.where(chosen, self.merged[np.where(chosen, rank, 0)], symbols)
            keep = ~ended & ~np.concatenate(([False], chosen[:-1]))
            symbols, word = symbols[keep], word[keep]
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(len(pieces), np.int64)
        word = np.concatenate(done_words)
        return np.concatenate(done_symbols)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        data, bounds = flat_bytes(texts)
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first, last in slices(bounds):
            part, inner = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            starts, ends = word_ranges(part, inner)
            flat, sizes = self.table.lookup(part, starts, ends)
            ids.append(flat)
            counts.append(sums_between(sizes, starts, inner))
        return np.concatenate(ids), np.concatenate(counts)

    def decode(self, ids: list[int]) -> str:
        """The tokens with their word ends, joined by spaces: this tokenizer
        file names no decoder, and the library then joins tokens so."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The tokenizer of this Python process, with the words it already knows."""
    return WordBpe(path)


def encoded_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, the number of ids of its text, and SHA-256 of the ids and of
    the text decoded from them. A null text counts as empty: no ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            ids, counts = bpe.encode(batch.column("text"))
            ends = np.cumsum(counts)
            id_sums, text_sums = [], []
            for a, b in zip((ends - counts).tolist(), ends.tolist()):
                own = ids[a:b].tolist()
                id_sums.append(hashlib.sha256(" ".join(map(bpe.numbers.__getitem__, own)).encode()).hexdigest())
                text_sums.append(hashlib.sha256(bpe.decode(own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return encoded_digests(tables.read(spark, tables_dir, "documents"), tokenizer_file(WORD_BPE_FILE))
