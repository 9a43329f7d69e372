"""Score toxicity by the most similar labelled documents.

Documents are TF-IDF vectors over terms that tell the labels apart: words,
runs of marks and beginnings of words.  The nearest examples by exact cosine
come from an inverted index cut into blocks of examples.  Each term keeps its
largest weight per block, so a block whose best possible cosine is below the
neighbours found so far is never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.samples import fit_in_task, label_shares, labelled_sample
from cellarml.llm.tokens import Runs, text_runs

BEGINNINGS = (7, 10)
BLOCK = 64


def document_terms(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """(text, term hash) of every run and of the beginnings of longer ones."""
    docs, terms = [runs.doc], [runs.hashes()]
    for n in BEGINNINGS:
        longer = runs.end - runs.start > n
        docs.append(runs.doc[longer])
        terms.append(runs.hashes(n)[longer] ^ np.uint64(n))
    return np.concatenate(docs), np.concatenate(terms)


def _counted(doc: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order, with their counts."""
    order = np.lexsort((term, doc))
    doc, term = doc[order], term[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return doc[at], term[at], np.diff(np.append(at, len(doc)))


@dataclass
class Examples:
    """Labelled documents as an inverted index with a bound per term and block."""

    ids: np.ndarray
    toxic: np.ndarray  # 0 or 1
    worth: np.ndarray  # documents that an example stands for
    terms: np.ndarray  # sorted hashes
    idf: np.ndarray
    posting_doc: np.ndarray  # by term, then example
    posting_weight: np.ndarray
    starts: np.ndarray  # (terms, blocks + 1): where a term's postings of a block begin
    bounds: np.ndarray  # (terms, blocks): a term's largest weight in a block
    unmarked: float  # share of toxic documents among those without any term
    base: float  # share of toxic documents
    neighbours: int

    def weigh(self, doc: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalised TF-IDF entries (text, term number, weight) of known terms."""
        at = np.searchsorted(self.terms, term)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == term if len(self.terms) else np.zeros(len(term), bool)
        doc, at, count = _counted(doc[known], at[known])
        weight = (1 + np.log(count)) * self.idf[at]
        norm = np.sqrt(np.bincount(doc, weight**2, int(doc.max()) + 1 if len(doc) else 0))
        return doc, at, weight / norm[doc]

    def _read(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact cosines of the examples in these blocks that share a term."""
        start = self.starts[term[:, None], blocks].ravel()
        n = self.starts[term[:, None], blocks + 1].ravel() - start
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(
            self.posting_doc[at], self.posting_weight[at] * np.repeat(np.repeat(weight, len(blocks)), n), len(self.ids)
        )
        found = np.flatnonzero(score)
        return found, score[found]

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, nearest first, ties by number."""
        bound = weight @ self.bounds[term]
        order = np.argsort(-bound, kind="stable")
        first = order[:4]
        found, score = self._read(term, weight, first)
        k = self.neighbours
        least = np.partition(score, -k)[-k] if len(score) >= k else 0.0
        rest = order[4:]
        rest = rest[bound[rest] >= max(least - 1e-9, 1e-12)]
        if len(rest):
            more, more_score = self._read(term, weight, rest)
            found, score = np.concatenate([found, more]), np.concatenate([score, more_score])
        if len(score) > k:
            near = score >= np.partition(score, -k)[-k] - 1e-9
            found, score = found[near], score[near]
        best = np.lexsort((found, -score.round(9)))[:k]
        return found[best], score[best]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Per (lower-case) text the belief that it is toxic, and the ids of the
        nearest examples that speak for the larger side."""
        belief = np.full(len(texts), self.base)
        evidence: list[list[int]] = [[] for _ in range(len(texts))]
        for runs in text_runs(texts):
            belief[runs.first + np.unique(runs.doc)] = self.unmarked
            doc, term, weight = self.weigh(*document_terms(runs))
            if not len(doc):
                continue
            cuts = np.flatnonzero(np.diff(doc)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(doc)], strict=True):
                found, cosine = self.nearest(term[a:b], weight[a:b])
                vote = self.worth[found] * cosine / (1.05 - np.minimum(cosine, 1))
                own = runs.first + int(doc[a])
                belief[own] = (vote @ self.toxic[found] + self.base * 0.1) / (vote.sum() + 0.1)
                side = self.toxic[found] == (belief[own] >= 0.5)
                evidence[own] = self.ids[found[side][:3]].tolist()
        return belief, evidence


def _dependence(toxic_with: np.ndarray, with_term: np.ndarray, toxic: float, n: int) -> np.ndarray:
    """Log-likelihood ratio between a label that depends on the term and one that does not."""
    gain = np.zeros(len(with_term))
    for own, total in ((toxic_with, with_term), (toxic * n - toxic_with, n - with_term)):
        for part, share in ((own, toxic), (total - own, 1 - toxic)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain += np.where(part > 0.5, 2 * part * np.log(part / np.maximum(total * share, 1e-12)), 0)
    return gain


def fit_examples(
    sample: pa.Table, shares: dict[str, float], terms: int = 4096, neighbours: int = 15
) -> Examples:
    """Index a labelled sample (doc_id, text, label '0' or '1') of lower-case texts.

    The vocabulary holds the up to `terms` terms whose presence depends most on
    the label, and none that could do so by chance.  `shares` gives
    each label's part of all labelled documents, which the sample need not keep.
    """
    toxic = np.array([x == "1" for x in sample["label"].to_pylist()], bool)
    n = len(toxic)
    pairs = []
    for runs in text_runs(pa.array(sample["text"].to_pylist(), pa.large_string())):
        doc, term, _ = _counted(*document_terms(runs))
        pairs.append((doc + runs.first, term))
    doc, term = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int), np.zeros(0, np.uint64))
    known, which = np.unique(term, return_inverse=True)
    with_term = np.bincount(which, minlength=len(known))
    toxic_with = np.bincount(which, toxic[doc], len(known))
    gain = _dependence(toxic_with, with_term, float(toxic.mean()) if n else 0.0, n)
    chosen = np.sort(np.lexsort((known, -gain))[:terms])
    # With this bound, about one term in the whole vocabulary gets in by chance.
    chosen = chosen[gain[chosen] >= 2 * np.log(max(len(known), 2))]

    shares = {k: v / max(sum(shares.values()), 1e-9) for k, v in shares.items()}
    worth = np.where(toxic, shares.get("1", 0.0) / max(toxic.sum(), 1), shares.get("0", 0.0) / max((~toxic).sum(), 1)) * n
    index = Examples(
        np.array(sample["doc_id"].to_pylist(), np.int64), toxic.astype(float), worth, known[chosen],
        np.log(1 + n / np.maximum(with_term[chosen], 1)), np.zeros(0, int), np.zeros(0), np.zeros((0, 1), int),
        np.zeros((0, 0)), 0.0, shares.get("1", 0.0), neighbours,
    )
    entries = []
    for runs in text_runs(pa.array(sample["text"].to_pylist(), pa.large_string())):
        doc, at, weight = index.weigh(*document_terms(runs))
        entries.append((doc + runs.first, at, weight))
    doc, at, weight = (np.concatenate(x) for x in zip(*entries, strict=True)) if entries else (np.zeros(0, int),) * 3
    order = np.lexsort((doc, at))
    doc, at, weight = doc[order], at[order], weight[order]
    blocks = -(-n // BLOCK)
    cell = at * blocks + doc // BLOCK
    index.posting_doc, index.posting_weight = doc, weight
    index.starts = np.searchsorted(cell, np.arange(len(chosen))[:, None] * blocks + np.arange(blocks + 1))
    index.bounds = np.zeros((len(chosen), blocks))
    np.maximum.at(index.bounds.reshape(-1), cell, weight)
    bare = np.ones(n, bool)
    bare[doc] = False
    index.unmarked = float((worth * toxic)[bare].sum() / worth[bare].sum()) if bare.any() else index.base
    return index


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.7,
    examples_per_label: int = 4_000,
    max_chars: int = 20_000,
    neighbours: int = 15,
    terms: int = 4096,
) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from
    `threshold` on) and evidence, the ids of up to three nearest examples.

    `labels` holds (doc_id, label 0 or 1); about `examples_per_label` documents
    of each label, none longer than `max_chars`, are indexed by the up to `terms` terms
    that tell the labels apart best.  Texts without
    any telling term get the share of toxic documents among such examples;
    null and empty texts, the share among all.  Repeated rows are scored each;
    an empty table gives no rows.
    """
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    shares = label_shares(labels)
    sample = labelled_sample(lowered, labels, examples_per_label, max_chars)
    shared = fit_in_task(sample, lambda rows: fit_examples(rows, shares, terms, neighbours))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, evidence = shared.value.score(batch.column(1))
            columns = [pa.array(score), pa.array((score >= threshold).astype(np.int32)), pa.array(evidence, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "score", "predicted", "evidence"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return lowered.mapInArrow(run, f"doc_id {kind}, score double, predicted int, evidence array<long>")
