"""Join documents whose sets of five-word shingles are similar by Jaccard.

Candidates come from a forest of MinHash tries: each tree orders the texts by a
few hash minima, and texts that share a prefix of them meet.  Every text starts
with full prefixes and shortens them, first in the trees where that brings in the
fewest other texts, until it meets a partner at the threshold with the wanted
probability.  Candidates are then verified on the shingles of the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarml.llm.components import connected_components
from cellarml.llm.tokens import WORD, Runs, mix, text_runs

WORDS = 5
TREES = 16
DEPTH = 5
CROWD = 1_024  # texts under one prefix that are compared with each other before verification
BLOCK_TEXTS = 1_000
BLOCK_WORDS = 1_000_000
_LEAST = 1e-300
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingles(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every five consecutive words.  A shorter text has one
    shingle of all its words; marks and the case of `runs` do not count apart."""
    words = runs.kind == WORD
    doc, own = runs.doc[words], runs.hashes()[words]
    n = len(doc)
    total = np.zeros(n, np.uint64)
    whole = np.zeros(n, bool)
    for k in range(WORDS):
        left = max(n - k, 0)
        same = np.zeros(n, bool)
        same[:left] = doc[k:] == doc[:left]
        later = np.zeros(n, np.uint64)
        later[:left] = own[k:]
        total = total * _STEP + np.where(same, later, np.uint64(0))
        whole = same
    first = np.ones(n, bool)
    first[1:] = doc[1:] != doc[:-1]
    keep = whole | first
    return doc[keep], mix(total[keep])


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix under which a pair at the threshold meets in some tree
    with probability `recall`, if all trees use it: no text needs a shorter one."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _signatures(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(doc_id, high, low, words, signature): a fingerprint of the text's
    shingles, their number, and the minima of all trees; null for no words."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 63, TREES * depth, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            prints, count = np.zeros((n, 2), np.uint64), np.zeros(n, np.int64)
            minima = np.zeros((n, len(factors)), np.uint32)
            for runs in text_runs(batch.column(1)):
                doc, own = shingles(runs)
                if not len(doc):
                    continue
                start = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
                at = runs.first + doc[start]
                count[at] = np.diff(np.append(start, len(doc)))
                prints[at, 0] = np.add.reduceat(own, start)
                prints[at, 1] = np.add.reduceat(mix(own + _STEP), start)
                for k, factor in enumerate(factors):
                    minima[at, k] = np.minimum.reduceat(((own * factor) >> np.uint64(32)).astype(np.uint32), start)
            none = count == 0
            signature = pa.array([None if e else row.tobytes() for e, row in zip(none, minima, strict=True)], pa.binary())
            prints = [pa.array(prints[:, i].view(np.int64), mask=none) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *prints, pa.array(count), signature], names=["doc_id", "high", "low", "words", "signature"]
            )

    return texts.mapInArrow(run, "doc_id long, high long, low long, words long, signature binary")


def matched_prefixes(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(text, key, tree, length, n, first): the prefixes under which candidates
    meet, with each of their texts, the number of these and the smallest one.

    `texts` holds (text, signature).  A text misses a partner at the threshold with
    a chance of 1 - threshold ** length in each tree.  It shortens its prefixes one
    hash at a time, those first that fewest texts share, until the product of these
    chances is at most 1 - `recall`.  A prefix that one text asks for counts for all
    texts under it, so a pair meets if either of the two reaches the other.
    """
    least = prefix_length(threshold, recall)
    missed = [math.log(max(1 - threshold**length, _LEAST)) for length in range(least, DEPTH + 1)]
    gains = [longer - shorter for shorter, longer in zip(missed, missed[1:], strict=False)] + [0.0]
    needed = TREES * missed[-1] - math.log(max(1 - recall, _LEAST))

    def prefix(tree: int, length: int):
        key = F.xxhash64(F.substring("signature", 4 * DEPTH * tree + 1, 4 * length), F.lit(tree))
        return F.struct(key.alias("key"), F.lit(tree).alias("tree"), F.lit(length).alias("length"))

    prefixes = [prefix(tree, length) for tree in range(TREES) for length in range(least, DEPTH + 1)]
    every = texts.select("text", F.inline(F.array(*prefixes)))
    shared = every.groupBy("key").agg(F.count("*").alias("n"), F.min("text").alias("first")).where("n > 1")
    matched = every.join(shared, "key")

    gain = F.get(F.array(*map(F.lit, gains)), F.col("length") - least)
    own = Window.partitionBy("text")
    before = own.orderBy("n", F.desc("length"), "tree").rowsBetween(Window.unboundedPreceding, -1)
    alone = TREES * sum(gains) - F.sum("gain").over(own)  # prefixes that no other text shares shorten at no cost
    reached = alone + F.coalesce(F.sum("gain").over(before), F.lit(0.0))
    asked = (
        matched.withColumn("gain", gain)
        .withColumn("reached", reached)
        .where((F.col("length") == DEPTH) | (F.col("reached") < needed))
        .groupBy("text", "tree")
        .agg(F.min(F.struct("length", "key")).alias("shortest"))
        .select("shortest.key")
        .distinct()
    )
    return matched.join(asked, "key", "left_semi").select("text", "key", "tree", "length", "n", "first")


def _prefix_links(members: DataFrame, least: float) -> DataFrame:
    """Edges (a, b) that connect the texts under each prefix whose share of equal
    minima is `least` or more.  `members` is dealt and sorted by `key`."""

    def linked(key: np.ndarray, text: np.ndarray, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ties every connected text to the smallest one under its prefix."""
        group, label = np.arange(len(key)), np.arange(len(key))
        for back in range(1, len(key)):
            here = group[back:][key[back:] == key[:-back]]
            if not len(here):
                break
            here = here[label[here] != label[here - back]]
            here = here[(minima[here] == minima[here - back]).mean(1) >= least]
            while (label[here] != label[here - back]).any():
                low, high = (f(label[here], label[here - back]) for f in (np.minimum, np.maximum))
                joined = np.arange(len(key))
                np.minimum.at(joined, high, low)
                label = joined[label]
        tied = label != group
        return text[tied], text[label[tied]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None

        def out(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key, text = batch["key"].to_numpy(), batch["text"].to_numpy()
            data = b"".join(batch["signature"].to_pylist())
            now = (key, text, np.frombuffer(data, np.uint32).reshape(len(key), -1))
            if held is not None:
                now = tuple(np.concatenate(x) for x in zip(held, now, strict=True))
            last = np.searchsorted(now[0], now[0][-1])  # the last prefix may go on in the next batch
            held = tuple(x[last:] for x in now)
            yield out(*linked(*(x[:last] for x in now)))
        if held is not None:
            yield out(*linked(*held))

    return members.select("key", "text", "signature").mapInArrow(run, "a long, b long")


def _shingle_sets(contents: DataFrame) -> DataFrame:
    """(text, component, shingles): the distinct shingles of each `content`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in text_runs(batch["content"]):
                doc, own = shingles(runs)
                order = np.lexsort((own, doc))
                doc, own = doc[order], own[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (own[1:] != own[:-1])
                ends = np.searchsorted(doc[new], np.arange(runs.n + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(own[new].view(np.int64)))
                rows = batch.slice(runs.first, runs.n)
                yield pa.RecordBatch.from_arrays([rows["text"], rows["component"], sets], names=["text", "component", "shingles"])

    return contents.select("text", "component", "content").mapInArrow(run, "text long, component long, shingles array<long>")


def _differences(contents: DataFrame) -> DataFrame:
    """(text, component, size, marks): the number of shingles of each text, and the
    shingles by which it differs from the first text of its component.

    Near copies differ in little, so this is what large components are verified
    from.  Components that fit one block are compared with no text: their marks
    are their shingles.
    """
    sizes = contents.groupBy("component").agg(F.count("*").alias("n"), F.sum("words").alias("words"))
    large = sizes.where((F.col("n") > BLOCK_TEXTS) | (F.col("words") > BLOCK_WORDS)).select("component")
    first = _shingle_sets(contents.where("text = component").join(large, "component", "left_semi"))
    sets = _shingle_sets(contents).join(first.select("component", F.col("shingles").alias("base")), "component", "left")
    apart = F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles"))
    return sets.select("text", "component", F.size("shingles").alias("size"), F.coalesce(apart, "shingles").alias("marks"))


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """(text, root, links) for the texts with a partner in their part: the number
    of partners at the threshold and the smallest text connected there."""

    def compare(ids: np.ndarray, block: np.ndarray, within: bool, size: np.ndarray, doc: np.ndarray, mark: np.ndarray):
        n = len(ids)
        _, column, times = np.unique(mark, return_inverse=True, return_counts=True)
        common = times[column] > 1  # marks of one text only are in no intersection
        column = (np.cumsum(times > 1) - 1)[column[common]]
        order = np.argsort(column, kind="stable")
        column, row = column[order], doc[common][order]
        shared = np.zeros((n, n), np.float32)
        width = max(256, 4_000_000 // n)
        cuts = np.searchsorted(column, np.arange(0, int(column[-1]) + 1 + width, width)) if len(column) else []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = np.zeros((n, width), np.float32)
            part[row[a:b], column[a:b] % width] = 1
            shared += part @ part.T
        # Two sets differ where exactly one of them differs from the text both are compared with.
        same = (size - np.bincount(doc, minlength=n)) / 2
        shared = shared + same[:, None] + same
        near = shared >= threshold * (size[:, None] + size - shared) - 1e-6
        near[np.arange(n), np.arange(n)] = False
        if not within:  # links inside a block count once, where it is paired with itself
            near &= block[:, None] != block
        root = np.arange(n)
        while True:
            low = np.minimum(root, np.where(near, root, n).min(1))
            low = low[low]
            if (low == root).all():
                break
            root = low
        links = near.sum(1)
        return ids[links > 0], ids[root[links > 0]], links[links > 0]

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("component", "ascending"), ("pair", "ascending"), ("text", "ascending")])
        ids, block, within, size = (rows[c].to_numpy() for c in ("text", "block", "within", "size"))
        part = rows["component"].to_numpy(), rows["pair"].to_numpy()
        cuts = np.flatnonzero((np.diff(part[0]) != 0) | (np.diff(part[1]) != 0)) + 1
        marks = pa.concat_arrays(rows["marks"].chunks)
        at = np.concatenate([[0], np.cumsum(marks.value_lengths().to_numpy())])
        marks = marks.flatten().to_numpy()
        out = [(np.zeros(0, np.int64),) * 3]
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            doc = np.repeat(np.arange(b - a), np.diff(at[a : b + 1]))
            out.append(compare(ids[a:b], block[a:b], within[a], size[a:b].astype(np.int64), doc, marks[at[a] : at[b]]))
        return pa.table(dict(zip(("text", "root", "links"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return members.groupBy("bin").applyInArrow(run, "text long, root long, links long")


def join_similar(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id that a chain of
    similar texts leads to), links (other texts with a Jaccard similarity of
    `threshold` or more) and copies (documents with the same words, itself included).

    Texts are compared in lower case and without marks.  Documents with the same
    words are one text, so their pairs are never listed.  Documents without a
    word (null and empty texts too) are alone in their class, with no links and
    one copy; rows without an id are left out.  An empty table gives no rows.

    Large groups of similar texts are verified in pairs of blocks, so a task
    holds at most two blocks.  Only what sets a text apart from the first of its
    group is sent to them.  Their number grows with the square of the group, as
    does the number of links that are counted.
    """
    lowered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("content"))
    lowered = lowered.where("doc_id is not null")
    signed = _signatures(lowered).checkpoint()
    texts = (
        signed.where("signature is not null")
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "words", "signature")).alias("first"), F.count("*").alias("copies"))
        .select("high", "low", "copies", F.col("first.doc_id").alias("text"), "first.words", "first.signature")
        .checkpoint()
    )
    # The texts of a crowded prefix are tied to its smallest text where they are, so that no
    # task has to hold them all.
    members = matched_prefixes(texts, threshold, recall)
    crowded = members.where(F.col("n") > CROWD).select(F.col("text").alias("a"), F.col("first").alias("b"))
    few = members.where(F.col("n") <= CROWD).select("text", "key").join(texts.select("text", "signature"), "text")
    sorted_few = few.repartition("key").sortWithinPartitions("key", "text")
    # 80 minima estimate a similarity to about 0.05; a true pair would have to be off by four times that.
    candidates = connected_components(_prefix_links(sorted_few, threshold - 0.2).union(crowded))

    sized = candidates.select(F.col("node").alias("text"), "component").join(texts.select("text", "words"), "text")
    contents = (
        sized.join(lowered.where("content is not null").withColumnRenamed("doc_id", "text"), "text")
        .groupBy("text")  # a repeated row counts once
        .agg(*(F.min(c).alias(c) for c in ("component", "words", "content")))
    )
    apart = _differences(contents).checkpoint()
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.size("marks")) / BLOCK_WORDS, F.lit(1)))
    parts = apart.groupBy("component").agg(blocks.alias("blocks"), F.sum(F.size("marks")).alias("all_marks")).checkpoint()
    bins = max(1, (parts.agg(F.sum("all_marks")).first()[0] or 0) // BLOCK_WORDS)
    own = F.pmod(F.xxhash64("text"), F.col("blocks"))
    pair = F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    placed = (
        apart.join(parts, "component")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "component", "text", "block", "size", "marks",
            (F.col("block") == F.col("other")).alias("within"),
            F.xxhash64(pair).alias("pair"),
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
            .otherwise(F.xxhash64("component", pair)).alias("bin"),
        )
    )
    verified = _verified(placed, threshold).checkpoint()
    classes = connected_components(verified.select(F.col("text").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("text").agg(F.sum("links").alias("links"))
    named = (
        texts.select("high", "low", "copies", "text")
        .join(links, "text", "left")
        .join(classes.select(F.col("node").alias("text"), "component"), "text", "left")
    )
    return signed.select("doc_id", "high", "low").join(named, ["high", "low"], "left").select(
        "doc_id",
        F.coalesce("component", "text", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
    )


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """`documents` with one document of each class of similar texts: the one with
    the smallest id.  A repeated id stays once."""
    classes = join_similar(documents, **options).select("doc_id", "class_id").checkpoint()
    dropped = classes.where("doc_id <> class_id").select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    repeated = classes.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    first = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).union(first)
