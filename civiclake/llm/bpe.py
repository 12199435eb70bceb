"""BPE encoding and decoding of a corpus with a word-end vocabulary.

A text is normalised and split into words; each distinct word is encoded once.
The merges of many words run together in numpy: the symbols of all words lie in
one flat array, and every round looks up the ranks of all neighbouring pairs by
binary search over the sorted pair keys, then merges each word's lowest-ranked
pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.tables import read_source

VOCABULARY = "word_bpe_49k.json"
#: Distinct words that one task remembers before it starts afresh.
WORD_CACHE = 400_000
#: Texts whose new words are merged together.
BATCH = 2048
#: Documents whose tokens leave a task together; they are several times as large as the documents.
SENT_ROWS = 512
#: White space that separates words; Python's own splitting also breaks at U+001C to U+001F.
_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_CONTROLS = regex.compile(r"[\x1c-\x1f]")
_NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: itself where printable, else from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of several slices, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class WordBPE:
    """Encoder and decoder of one vocabulary file in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        end = spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words."""
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __getstate__(self) -> dict:
        """Tasks get the vocabulary without the words remembered so far."""
        return {k: v for k, v in vars(self).items() if k != "index"}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.forget()

    def rank_pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pairs that start at the given places; ``_NO_PAIR`` where none does."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] << 32 | symbols[after]
        place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where((self.keys[place] == pairs) & (word[at] == word[after]) & (after > at), self.ranks[place], _NO_PAIR)

    def merge(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of tokens of each word.  No word may be empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(words)), sizes)
        rank = self.rank_pairs(symbols, word, np.arange(len(symbols)))
        done_ids, done_words = [symbols[:0]], [word[:0]]
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            open_ = lowest < _NO_PAIR
            if not open_.all():
                done_ids.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, rank, lowest = symbols[open_], word[open_], rank[open_], lowest[open_]
            where = np.flatnonzero(rank == lowest)
            if not len(where):
                break
            # of overlapping pairs such as a-a-a, the left one merges first
            run = np.flatnonzero(np.diff(where, prepend=-2) > 1)
            where = where[(np.arange(len(where)) - np.repeat(run, np.diff(run, append=len(where)))) % 2 == 0]
            symbols[where] = self.merged[rank[where]]
            keep = np.ones(len(symbols), bool)
            keep[where + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            where = where - np.arange(len(where))
            for at in (where, np.maximum(where - 1, 0)):  # only pairs next to a merge have changed
                rank[at] = self.rank_pairs(symbols, word, at)
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=len(words))

    def pieces(self, word: str) -> list[str]:
        """The parts of a word that are encoded apart: contractions, runs of letters, single digits, other runs."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")  # a capital sigma ignores its place in the word
        word = word.lower()
        if word.isalpha():
            return [word]
        core = word.rstrip(".,;:!?")
        return [core, word[len(core) :]] if core.isalpha() else _PIECE.findall(word)

    def learn(self, words: list[str]) -> None:
        """Encode newly met words, given in the order in which ``index`` numbered them."""
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        parts = [[w] if w in self.special else self.pieces(w) for w in words]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        of = np.fromiter((number[p] for found in parts for p in found), np.int64, counts.sum())
        known = [(i, self.special[p]) for i, p in enumerate(number) if p in self.special]
        ids, sizes = self.merge([b"!" if p in self.special else p.encode("utf-8", "replace") for p in number])
        starts = np.cumsum(sizes) - sizes
        for i, special in known:  # held a place of one token
            ids[starts[i]] = special
        flat = expand(starts[of], sizes[of])
        ends = np.concatenate([[0], np.cumsum(sizes[of])])[np.concatenate([[0], np.cumsum(counts)])]
        self.starts = np.concatenate([self.starts, len(self.ids) + ends[:-1]])
        self.sizes = np.concatenate([self.sizes, np.diff(ends)])
        self.ids = np.concatenate([self.ids, ids[flat]])

    def split(self, text: str) -> list[str]:
        """Words of a text; the special tokens' strings stand alone."""
        if "<|" in text:
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            if len(parts) > 1:
                return [w for p in parts for w in ([p] if p in self.special else self.split(p))]
        return list(filter(None, _SPACE.split(text))) if _CONTROLS.search(text) else text.split()

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for at in range(0, len(texts), BATCH):
            if len(self.index) > WORD_CACHE:
                self.forget()
            numbered = [np.array(list(map(self.index.__getitem__, self.split(t))), dtype=np.int64) for t in texts[at : at + BATCH]]
            if len(self.index) > len(self.starts):
                self.learn(list(self.index)[len(self.starts) :])
            for words in numbered:
                yield self.ids[expand(self.starts[words], self.sizes[words])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, word ends included, with single spaces between them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def load_vocabulary(folder: str | None = None) -> WordBPE:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return WordBPE(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_documents(docs: DataFrame, bpe: WordBPE) -> DataFrame:
    """``docs`` with its text encoded: all columns but text, then ``token_ids``.  A null or empty text has no tokens."""
    rest = [c for c in docs.columns if c not in ("text", "token_ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SENT_ROWS) for whole in batches for at in range(0, whole.num_rows, SENT_ROWS)):
            ids = list(bpe.encode([t or "" for t in batch.column("text").to_pylist()]))
            offsets = np.cumsum([0, *map(len, ids)])
            flat = pa.array(np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32))
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)], [*rest, "token_ids"])

    schema = docs.select(*rest).selectExpr("*", "array(0) AS token_ids").schema
    return docs.select(*rest, "text").mapInArrow(encode, schema)


def round_trip(docs: DataFrame, bpe: WordBPE) -> DataFrame:
    """Token count of each document, and digests of its ids (little-endian, 32 bits each) and of the text decoded from them."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, packed, decoded = [], [], []
            for ids in bpe.encode([t or "" for t in batch.column("text").to_pylist()]):
                counts.append(len(ids))
                packed.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(packed, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = docs.selectExpr("doc_id", "0L AS n_tokens", "'' AS ids_sha256", "'' AS decoded_sha256").schema
    return docs.select("doc_id", "text").mapInArrow(check, schema)


def encoded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of its decoded text."""
    return round_trip(read_source(spark, data_dir, "documents"), load_vocabulary())
