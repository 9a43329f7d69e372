"""Prefix tries, page archives and Merkle manifests against plain recomputations.
All conversations, pages and records here are made up for the tests."""

import base64
import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from cellarml.llm import merkle, ordered, trie, warc

PAGES = "page_id long, url string, html string, digest int"


def test_running_sums_cross_partitions(spark):
    rows = [(None if g == 3 else g, i, i * i, "x") for g, n in enumerate((1, 500, 3, 7, 90)) for i in range(n)]
    table = spark.createDataFrame(rows, "group int, at long, square long, last_name string")
    for parts in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found = ordered.running_sums(table, "group", [F.col("at")], {"total": ("square", 1), "order": ("at", 3)}).collect()
        assert len(found) == len(rows)
        for r in found:
            assert r.place == r.at and r.total == sum(i * i for i in range(r.at + 1)) and r.total_before == r.total - r.square
            assert (r.order - sum(i * 3**i for i in range(r.at + 1))) % 2**64 == 0
        assert sum(r.last for r in found) == 5
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert ordered.running_sums(table.limit(0), "group", [F.col("at")]).count() == 0


def test_look_up_of_hot_rare_and_missing_keys(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, 1).when(F.col("id") < 2990, F.col("id")).alias("key"))
    sizes = rows.where("key < 2900").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    found = {r.id: r.first for r in ordered.look_up(rows, sizes, ["key"], "n").collect()}
    assert found == {i: 0 if i < 2000 else i if i < 2900 else None for i in range(3000)}


def brute_trie(conversations):
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) if below else 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children.get(node, [])), leaves[node], saved[node])
        for node, own in members.items()
    }


@pytest.mark.parametrize("widest", [4, 1 << 20])  # four counters prove nothing, so all is grouped exactly
def test_trie_equals_brute_force(spark, widest):
    draw = random.Random(3)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["yes", "no way", "", "a b c"]))
    conversations = {c: tuple(turn() for _ in range(draw.randint(1, 6))) for c in range(-5, 150)}
    conversations |= {c: conversations[7] for c in range(200, 240)}  # copies
    conversations |= {300: tuple(("user", str(i)) for i in range(700)), 301: tuple(("user", str(i)) for i in range(650))}
    rows = [(c, i or None, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "left out", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 900]], "conv_id long")
    found = trie.prefix_trie(turns, ids, widest)
    nodes = found.nodes.collect()
    assert len(nodes) == len({(r.conv_id, r.depth) for r in nodes})
    assert {tuple(r)[:7] for r in nodes} == brute_trie(conversations | {900: ()})
    ends = {(r.conv_id, r.depth) for r in found.ends.collect()}
    assert ends == {(c, len(t)) for c, t in conversations.items()} | {(900, 0)}


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(none).nodes.count() == 0
    silent = trie.prefix_trie(none, spark.range(4, 6).toDF("conv_id")).nodes.collect()
    assert [tuple(r)[:7] for r in silent] == [(4, 0, None, 2, 0, 1, 0)]


def test_archives_round_trip(spark, scratch):
    cut = "before WARC/1.1\r\nWARC-Type: response\r\n\r\n after"
    htmls = ["<p>é</p>", None, "", "<p>é</p>", cut, cut, "x" * 500, "<p>é</p>"]
    rows = [(i * 10, f"http://a.example/{i} \n", h, 0) for i, h in enumerate(htmls)]
    rows += [(30, "http://b.example/", "<p>é</p>", 0), (None, None, "", 1), (50, None, "of its own", 1)]
    pages = spark.createDataFrame(rows, PAGES)
    warc.write_archive(pages, f"{scratch}/a", roll_bytes=600)
    found = warc.read_archive(spark, f"{scratch}/a").collect()
    assert len(found) == len(rows) and all(r.intact for r in found)
    first = {}
    for page, _, html, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", page)
    seen = set()
    for r in sorted(found, key=lambda r: (r.page_id is not None, r.page_id, r.record_type)):
        if r.page_id is None:
            assert (r.record_type, r.url, r.payload) == ("response", None, b"")
        elif r.record_type == "response":
            own = r.payload.decode()
            assert first[own] == r.page_id and own not in seen
            seen.add(own)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
        else:
            own = next(h or "" for p, _, h, _ in rows if p == r.page_id and first[h or ""] == r.refers_to)
            assert r.payload is None and r.payload_bytes == len(own.encode())
    assert seen == set(first)
    names = sorted(n for n in os.listdir(f"{scratch}/a") if n.startswith("records"))
    assert len(names) > 2
    archive = [gzip.open(f"{scratch}/a/{n}").read() for n in names]  # any reader of compressed files can open them
    assert all(a.startswith(b"WARC/1.1\r\n") and a.endswith(b"\r\n\r\n") for a in archive)
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    warc.write_archive(pages.repartition(5), f"{scratch}/b", roll_bytes=600)
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert archive == [gzip.open(f"{scratch}/b/{n}").read() for n in names]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, f"{scratch}/a")


def test_archives_of_large_small_and_no_pages(spark, scratch):
    large = "0123456789abcdef" * (1 << 20) + "end"
    pages = spark.createDataFrame([(1, "u", large, 0), (2, "v", "ab", 0), (3, "w", "ab", 0)], PAGES)
    warc.write_archive(pages, f"{scratch}/large", least_bytes=3)
    found = warc.read_archive(spark, f"{scratch}/large").orderBy("page_id").collect()
    assert [(r.page_id, r.record_type, r.payload.decode()) for r in found] == [(1, "response", large), (2, "response", "ab"), (3, "response", "ab")]
    warc.write_archive(pages.limit(0), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_proofs(leaves):
    proofs, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            first = a - a % 3
            proofs[i].append(("".join(nodes[first:a]), "".join(nodes[a + 1 : first + 3])))
            at[i] = a // 3
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 8])  # blocks of three records exchange roots in up to four rounds
def test_proofs_equal_brute_force(spark, height):
    sizes = {None: 2, "": 1, "b": 100, "é": 28, "z": 9, "Z": 3}
    rows = [(None if i == 1 else i // 2 * 2, s, f"{s}{i}" if i % 5 else None, 0) for s, n in sizes.items() for i in range(n)]
    records = spark.createDataFrame(rows, "id long, source string, text string, root int")
    leaf = merkle.record_digest(F.col("id"), F.col("text"))
    found = merkle.merkle_proofs(records.withColumn("leaf", leaf), "source", "id", "leaf", ["source", "text"], height)
    found = found.withColumn("folded", merkle.folded_root("leaf", F.col("proof"))).collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees, expected = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = [(r[0], sha(part(r[0]) + part(r[2]))) for r in rows if r[1] == source]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[source] = own, *brute_proofs([x for _, x in own])
    root, tops = brute_proofs([subroot for _, subroot, _ in trees.values()])
    for (source, (own, subroot, proofs)), top in zip(trees.items(), tops, strict=True):
        expected += [(i, source, x, subroot, root, p + top) for (i, x), p in zip(own, proofs, strict=True)]
    order = lambda r: (str(r[1]), r[2], str(r[5]))
    got = [(r.id, r.source, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found]
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert all(r.folded == root for r in found)


def test_proofs_of_one_record_and_of_none(spark):
    one = spark.createDataFrame([(1, "s", "0a")], "id long, source string, leaf string")
    assert [tuple(r) for r in merkle.merkle_proofs(one, "source", "id", "leaf").collect()] == [(1, "0a", "0a", "0a", [])]
    assert merkle.merkle_proofs(one.limit(0), "source", "id", "leaf").count() == 0
