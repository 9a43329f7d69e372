"""Encode and decode texts with a word-level byte-pair vocabulary.

The tokenizer file is a JSON vocabulary for the `tokenizers` library whose
words end in a suffix token.  A word is held as its parts and the merge rank of
each pair of neighbours, two short contiguous arrays: find the lowest rank,
delete the boundary there, look up the ranks on either side anew, repeat.
Words of the same length are merged side by side, and each distinct word once.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = 1 << 60
LONG_WORD = 64
CACHED_WORDS = 100_000
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is visible Latin-1, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordEncoder:
    """Token ids of texts, by the vocabulary in the text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocab[a], self.vocab[b]] = (rank, self.vocab[a + b])
        self.base = max(self.vocab.values()) + 1
        keys = np.array([a * self.base + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.joined = np.zeros(len(model["merges"]), np.int64)
        for rank, joined in self.merges.values():
            self.joined[rank] = joined
        letters = byte_characters()
        self.byte_ids = np.array([self.vocab[c] for c in letters], np.int64)
        self.last_ids = np.array([self.vocab[c + self.suffix] for c in letters], np.int64)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str | tuple[str], bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, NEVER if they do not join."""
        pairs = left * self.base + right
        at = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == pairs, self.pair_ranks[at], NEVER)

    def _merge_equal(self, parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equally many parts, a row each, side by side.

        Every round joins one pair in each row, so the rows stay equally long;
        rows with nothing left to join leave.  Returns (row numbers, ids)."""
        done, rows = [], np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if parts.shape[1] == 1:
                done.append((rows, parts))
                break
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            if (ended := lowest == NEVER).any():
                done.append((rows[ended], parts[ended]))
                rows, parts, ranks, at, lowest = (x[~ended] for x in (rows, parts, ranks, at, lowest))
            n, width = parts.shape
            each = np.arange(n)
            parts[each, at] = self.joined[lowest]
            keep = np.ones((n, width), bool)
            keep[each, at + 1] = False
            parts = parts[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < width - 2))
                ranks[has, side[has]] = self._ranks(parts[has, side[has]], parts[has, side[has] + 1])
        return done

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same joins in the same order for one long word, from a heap:
        scanning thousands of ranks for every join would take quadratic time."""
        n = len(parts)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        heap = [(m[0], i, parts[i], parts[i + 1]) for i in range(n - 1) if (m := self.merges.get((parts[i], parts[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = (parts[left], parts[after[left]])
                    if m := self.merges.get(pair):
                        heapq.heappush(heap, (m[0], left, *pair))
        return [p for p in parts if p >= 0]

    def learn(self, words: set[str]) -> None:
        """Add the ids of new words to `known`, as little-endian 32-bit integers."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            by_length.setdefault(len(data), []).append((word, data))
        for length, same in by_length.items():
            if length > LONG_WORD:
                for word, data in same:
                    parts = [*map(int, self.byte_ids[list(data[:-1])]), int(self.last_ids[data[-1]])]
                    self.known[word] = np.array(self._merge_long(parts), "<u4").tobytes()
                continue
            letters = np.frombuffer(b"".join(d for _, d in same), np.uint8).reshape(-1, length)
            parts = self.byte_ids[letters]
            parts[:, -1] = self.last_ids[letters[:, -1]]
            for rows, ids in self._merge_equal(parts):
                width = 4 * ids.shape[1]
                data = ids.astype("<u4").tobytes()
                for i, row in enumerate(rows.tolist()):
                    self.known[same[row][0]] = data[i * width : (i + 1) * width]

    def _chunks(self, text: str) -> list[str]:
        """The normalised text, split at white space, which no word crosses."""
        # Letters are lowered one by one: a final sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split also splits at these control characters, which are no white space here.
        return [c for c in regex.split(r"\s+", text) if c] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str], special: bool = True) -> list[bytes]:
        """The ids of each text.  The names of special tokens in a text count
        as these tokens unless `special` is off."""
        split: list[list] = []
        for text in texts:
            if special and "<" in text and len(pieces := self.marks.split(text)) > 1:
                split.append([c for i, p in enumerate(pieces) for c in ([(p,)] if i % 2 else self._chunks(p))])
            else:
                split.append(self._chunks(text))
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        chunks = self.chunks
        if new := set().union(*split) - chunks.keys():
            words = {c: self.words.findall(c) for c in new if isinstance(c, str)}
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self.learn(set().union(*words.values()) - self.known.keys())
            for chunk in new:
                chunks[chunk] = (
                    b"".join(map(self.known.__getitem__, words[chunk]))
                    if isinstance(chunk, str)
                    else self.special[chunk[0]].to_bytes(4, "little")
                )
        return [b"".join(map(chunks.__getitem__, own)) for own in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, separated by blanks: the vocabulary names no decoder."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file (a few MB), to be sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


def encode_texts(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", special: bool = True) -> DataFrame:
    """One row per document: its key, n_tokens, the token ids as little-endian
    unsigned 32-bit integers (ids), and decoded, the text made from these ids.

    Null and empty texts have no tokens.  Repeated rows are encoded each;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for keys, ids in encoded_batches(batches, encoder, special):
            decoded = pa.array(map(encoder.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), decoded],
                names=[key, "n_tokens", "ids", "decoded"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col("text").alias("text")).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids binary, decoded string"
    )


def encoding_digests(documents: DataFrame, tokenizer_json: str, key: str = "doc_id") -> DataFrame:
    """Like `encode_texts`, with SHA-256 digests of the ids and of the decoded
    text in place of both, which are then never moved out of the task."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for keys, ids in encoded_batches(batches, encoder, True):
            digests = [
                [hashlib.sha256(x).hexdigest() for x in ids],
                [hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids],
            ]
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(x) // 4 for x in ids], pa.int64()), *[pa.array(d, pa.string()) for d in digests]],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col("text").alias("text")).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


_ENCODERS: dict[int, WordEncoder] = {}


def worker_encoder(shared: Broadcast) -> WordEncoder:
    """This Python worker's encoder, built once for all its tasks."""
    text = shared.value
    if (mark := hash(text)) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[mark] = WordEncoder(text)
    return _ENCODERS[mark]


def encoded_batches(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder, special: bool, most: int = 500_000
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Keys and ids for slices of the batches with up to `most` bytes, or one text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(sizes):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
            few = batch.slice(start, end - start)
            yield few.column(0), encoder.encode([t or "" for t in few.column(1).to_pylist()], special)
            start = end
    # The worker may serve other jobs next: keep the vocabulary, not the words.
    encoder.known.clear()
    encoder.chunks.clear()
    pa.default_memory_pool().release_unused()
