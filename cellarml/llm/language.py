"""Identify languages by cross-parsing.

A suffix automaton of a language's sample recognises every piece of text that
occurs in it.  A text is cut, from the left, into the longest phrases found in a
language's sample, across blanks; the language that needs the fewest phrases for the
text's length wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.samples import SharedModel, fit_in_task, labelled_sample
from cellarml.llm.tokens import mix

UNDETERMINED = "und"
BLANK = 32
STRETCH = 1_024  # bytes of a text that are parsed in one go; its stretches are parsed side by side
SLICE = 1 << 22
_NEW = 1 << 30
# ASCII letters and all bytes beyond ASCII tell languages apart; the rest reads as blank.
_READ = np.full(256, BLANK, np.uint8)
_READ[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
_READ[65:91] = range(97, 123)


def suffix_automaton(text: bytes, codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions (state, code) of the smallest automaton that reads exactly
    the substrings of `text` from state 0; -1 where none leads on.

    Built online: each character adds a state for the whole text so far, and
    splits off a state where shorter endings occur in more places."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes[np.frombuffer(text, np.uint8)].tolist():
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            follow = steps[at][c]
            if length[follow] != length[at] + 1:
                split = len(steps)
                steps.append(steps[follow].copy())
                length.append(length[at] + 1)
                link.append(link[follow])
                link[follow] = split
                while at >= 0 and steps[at].get(c) == follow:
                    steps[at][c] = split
                    at = link[at]
                follow = split
            link[new] = follow
        last = new
    table = np.full((len(steps), width), -1, np.int32)
    for state, own in enumerate(steps):
        if own:
            table[state, list(own)] = list(own.values())
    return table


@dataclass
class LanguageModel:
    """One automaton per language over shared character codes (0: unseen)."""

    languages: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]

    def __post_init__(self) -> None:
        """Join the automata to one table.  Where a phrase cannot go on, it leads to the state
        after the next phrase's first character and marks a new phrase."""
        self.roots = np.cumsum([0, *(len(t) for t in self.tables)])[:-1].astype(np.int32)
        joined = []
        for root, table in zip(self.roots, self.tables, strict=True):
            first = np.where(table[0] < 0, root, table[0] + root) | _NEW
            own = np.where(table < 0, first, table + root)
            own[0] = first
            joined.append(own.astype(np.int32))
        self.steps = np.concatenate(joined).ravel() if joined else np.zeros(0, np.int32)

    def __getstate__(self) -> tuple:
        """Few transitions exist, so only those are sent to the tasks."""
        steps = [(t.shape, np.flatnonzero(t >= 0), t[t >= 0]) for t in self.tables]
        return self.languages, self.codes, steps

    def __setstate__(self, state: tuple) -> None:
        self.languages, self.codes, steps = state
        self.tables = [np.full(shape, -1, np.int32) for shape, _, _ in steps]
        for table, (_, at, to) in zip(self.tables, steps, strict=True):
            table.ravel()[at] = to
        self.__post_init__()
        self.tables = []  # the joined table is enough to parse

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases that each text needs in each language, (texts, languages).  Stretches of
        `STRETCH` bytes are parsed apart, all side by side, a character at a time."""
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        out = np.zeros((len(texts), len(self.roots)))
        width, k = self.codes.max() + 1 if len(self.codes) else 1, len(self.roots)
        parts = -(-np.diff(offsets) // STRETCH)
        doc = np.repeat(np.arange(len(texts)), parts)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = offsets[doc] + nth * STRETCH
        length = np.minimum(offsets[doc + 1] - begin, STRETCH) if len(doc) else np.zeros(0, int)
        for a in range(0, len(doc), SLICE // STRETCH):
            own = slice(a, a + SLICE // STRETCH)
            order = np.argsort(-length[own], kind="stable")
            start, size = begin[own][order], length[own][order]
            state = np.tile(self.roots, (len(start), 1))
            count = np.zeros((len(start), k), np.int32)
            active = np.searchsorted(-size, -np.arange(int(size[0])), "left")  # stretches longer than i come first
            for i, n in enumerate(active.tolist()):
                code = self.codes[_READ[data[start[:n] + i]]]
                step = self.steps[state[:n] * width + code[:, None]]
                count[:n] += step >> 30
                state[:n] = step & (_NEW - 1)
            for language in range(k):
                out[:, language] += np.bincount(doc[own][order], count[:, language], len(texts))
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of belief, where every phrase more
        than the best language's halves a language's belief.  Texts without a letter
        of any script have none."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total = self.phrases(texts)
        lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        belief = np.exp2(total.min(1, keepdims=True) - total)
        best = total.argmin(1)
        score = np.where(lettered, belief[np.arange(len(best)), best] / belief.sum(1), 0.0)
        return [self.languages[b] if s else UNDETERMINED for b, s in zip(best.tolist(), lettered.tolist(), strict=True)], score


def fit_languages(sample: pa.Table, bytes_per_language: int = 60_000) -> LanguageModel:
    """Build the automata from a labelled sample (text, label).

    A language's documents give a piece of running text each, from a place drawn by
    a hash and all of equal length, up to `bytes_per_language` together.  With
    many documents, some wrong labels do little harm."""
    texts = [(x or "").encode() for x in sample["text"].to_pylist()]
    labels = np.array(sample["label"].to_pylist(), object)
    languages = sorted(set(labels.tolist()))
    pools = []
    for language in languages:
        own = [texts[i] for i in np.flatnonzero(labels == language)]
        left, pieces = bytes_per_language, []
        # Short texts leave more room for the others.
        for i, text in enumerate(sorted(own, key=len)):
            size = min(len(text), left // (len(own) - i))
            draw = int(mix(np.array([len(text) * 31 + i], np.uint64))[0])
            start = draw % (len(text) - size + 1)
            pieces.append(_READ[np.frombuffer(text, np.uint8)[start : start + size]].tobytes())
            left -= size
        pools.append(pieces)
    used = sorted({BLANK, *(c for pieces in pools for piece in pieces for c in set(piece))})
    codes = np.zeros(256, np.int64)
    codes[used] = np.arange(1, len(used) + 1)
    # No phrase may cross from one piece to the next, nor hold an unseen character.
    tables = [suffix_automaton(b"\0".join(p), codes, len(used) + 1) for p in pools]
    for table in tables:
        table[:, 0] = -1
    return LanguageModel(languages, codes, tables)


def learn_languages(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_language: int = 400,
    max_chars: int = 20_000,
    bytes_per_language: int = 60_000,
) -> SharedModel:
    """Automata of about `documents_per_language` documents of each language in
    `labels` (doc_id, label), none longer than `max_chars`, for all tasks.  Together they
    give up to `bytes_per_language` bytes of a language."""
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    sample = labelled_sample(lowered, labels, documents_per_language, max_chars)
    return fit_in_task(sample, lambda rows: fit_languages(rows, bytes_per_language))


def identify_languages(documents: DataFrame, model: SharedModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score (0 to 1).

    Texts that are null or have no letter are 'und' with score 0, and so is
    everything if no label was given.  Repeated rows are scored each; an empty
    table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = model.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    return lowered.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def label_languages(documents: DataFrame, model: SharedModel) -> DataFrame:
    """The documents that have a language, with it in their column `lang`.

    Null and empty texts and those without a letter go, whatever `lang` said.  Repeated
    rows are labelled alike; an empty table stays empty."""

    @F.arrow_udf("string")
    def language(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.predict(texts)[0], pa.string())

    # Not deterministic by name only, so that the filter does not predict a second time.
    found = language.asNondeterministic()(F.lower("text"))
    return documents.withColumn("lang", found).where(F.col("lang") != UNDETERMINED)
