"""Corpus operators against brute force, exact round trips and held-out accuracy.
All texts and vectors here are made up for the tests."""

import os
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellarml.llm import bpe, graph, jaccard, language, mixture, quality, segments, separators, shards, toxicity
from cellarml.llm.components import connected_components
from cellarml.llm.tokens import text_runs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, Shard int"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(3)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(400)]


@pytest.fixture(scope="module")
def odd_documents(spark, words):
    """Near copies, copies, repeated rows, nulls, empty and long texts, clashing columns."""
    draw = random.Random(4)
    base = [draw.choice(words) for _ in range(200)]
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper() + "!", None, "", "  \n", "a b", "a b", "#" * 5000, "z" * 3000]
    texts += [" ".join(draw.choice(words) for _ in range(60)) for _ in range(20)] + [" ".join(draw.choice(words) for _ in range(30_000))]
    rows = [(i, t, "xx" if i % 2 else None, ["s", None, "t"][i % 3], None, 0.5, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-2]], DOCUMENTS)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingle_set(text):
    own = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return frozenset(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else None


def test_similar_documents_match_all_pairs(odd_documents, no_documents):
    found = {r.doc_id: r for r in jaccard.join_similar(odd_documents).collect()}
    sets = {r.doc_id: s for r in odd_documents.collect() if (s := shingle_set(r.text))}
    texts = {s: min(i for i, t in sets.items() if t == s) for s in sets.values()}
    for doc, own in sets.items():
        links = [i for s, i in texts.items() if s != own and len(s & own) >= 0.8 * len(s | own)]
        assert found[doc].links == len(links)
        assert found[doc].class_id == min([texts[own], *links])
    assert {found[i].class_id for i in (3, 4, 5)} == {3, 4, 5}
    assert jaccard.join_similar(no_documents).count() == 0


@pytest.mark.parametrize("n", range(7))
def test_few_words_alone_are_one_shingle(n):
    runs = next(text_runs(pa.array([" ".join("abcdefg"[:n])])))
    doc, own = jaccard.shingles(runs)
    assert len(doc) == len(set(own.tolist())) == (max(1, n - 4) if n else 0)


def test_a_table_of_one_short_text(spark):
    for text in ("two words", "just three words"):
        found = jaccard.join_similar(spark.createDataFrame([(5, text)], "doc_id long, text string")).collect()
        assert [tuple(r) for r in found] == [(5, 5, 0, 1)]


def test_links_count_once_in_small_groups_of_long_texts(spark, words, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_WORDS", 100)  # each pair of texts is dealt into two blocks
    draw = random.Random(8)
    texts = [[draw.choice(words) for _ in range(60)] for _ in range(12)]
    rows = [(2 * i + j, " ".join([*t[:-1], last])) for i, t in enumerate(texts) for j, last in enumerate(("one", "other"))]
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.links) for r in found} == {(i, i - i % 2, 1) for i in range(24)}


def test_crowded_prefixes_are_not_gathered(spark, words, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD", 5)
    sizes, prefix_links = [], jaccard._prefix_links

    def watched(members, least):
        sizes.extend(r["count"] for r in members.groupBy("key").count().collect())
        return prefix_links(members, least)

    monkeypatch.setattr(jaccard, "_prefix_links", watched)
    draw = random.Random(9)
    base = [draw.choice(words) for _ in range(100)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(20)] + [(20 + i, " ".join([*base[50:], *base[:30], f"end{i}"])) for i in range(3)]
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.links) for r in found} == {(i, 0, 19) if i < 20 else (i, 20, 2) for i in range(23)}
    assert sizes and max(sizes) <= 5


def test_one_document_of_each_group_stays(odd_documents):
    kept = jaccard.keep_one_of_each(odd_documents)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == odd_documents.columns and len(ids) == len(set(ids))
    assert set(range(31)) - set(ids) == {1, 2, 7}


def test_prefixes_shorten_until_recall():
    assert jaccard.prefix_length(0.95, 0.999) == jaccard.DEPTH
    depth = jaccard.prefix_length(0.5, 0.999)
    assert 1 - (1 - 0.5**depth) ** jaccard.TREES >= 0.999 or depth == 1


def edited(draw, words, base, share):
    """`base` with a share of its words replaced."""
    return [draw.choice(words) if draw.random() < share else w for w in base]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_each_text_shortens_its_prefixes_until_recall(spark, words, threshold):
    draw = random.Random(14)
    base = [draw.choice(words) for _ in range(150)]
    rows = [(i, " ".join(edited(draw, words, base, 0.02))) for i in range(60)]
    signed = jaccard._signatures(spark.createDataFrame(rows, "doc_id long, content string"))
    found = jaccard.matched_prefixes(signed.select(F.col("doc_id").alias("text"), "signature"), threshold, 0.999).collect()
    minima = {r.doc_id: np.frombuffer(r.signature, np.uint32).reshape(jaccard.TREES, -1) for r in signed.collect()}
    under, shortest = {}, {}
    for r in found:
        under.setdefault((r.key, r.tree, r.length), set()).add(r.text)
        shortest[r.text, r.tree] = min(r.length, shortest.get((r.text, r.tree), 99))
    for (_, tree, length), texts in under.items():  # a prefix comes with all texts that share it
        one = minima[min(texts)][tree, :length]
        assert texts == {i for i, own in minima.items() if (own[tree, :length] == one).all()}
    least = jaccard.prefix_length(threshold, 0.999)
    for text in minima:  # a prefix that is not listed is shared by no other text
        missed = [1 - threshold ** shortest.get((text, tree), least) for tree in range(jaccard.TREES)]
        assert np.prod(missed) <= 0.001 + 1e-9
    assert len({r.length for r in found}) > 1


def test_large_groups_are_verified_by_their_differences(spark, words, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 8)  # several blocks
    draw = random.Random(15)
    base = [draw.choice(words) for _ in range(200)]
    rows = [(i, " ".join(edited(draw, words, base, 0.02))) for i in range(40)]
    sets = {i: shingle_set(t) for i, t in rows}
    found = jaccard.join_similar(spark.createDataFrame([*rows, rows[3]], "doc_id long, text string")).collect()
    wanted = {i: sum(len(own & s) >= 0.8 * len(own | s) for j, s in sets.items() if j != i) for i, own in sets.items()}
    assert {r.doc_id: r.links for r in found} == wanted and len(set(wanted.values())) > 1
    assert len(found) == 41


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 30")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_encoding_equals_the_tokenizers_library(odd_documents, no_documents):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    known, own = Tokenizer.from_file(path), bpe.WordEncoder(bpe.read_tokenizer(path))
    texts = [r.text or "" for r in odd_documents.collect()]
    texts += ["Σας ΟΔΟΣ", "a<|endoftext|>b", "don't I'LL 12345 x²", "日本語 🙂", "é\x1c\x85 x", "ab" * 400]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        wanted = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert own.decode(ids) == known.decode(wanted, skip_special_tokens=False)
    encoded = bpe.encoding_digests(odd_documents, bpe.read_tokenizer(path))
    assert encoded.count() == odd_documents.count() and encoded.where("doc_id = 3").first().n_tokens == 0
    assert bpe.encode_texts(no_documents, bpe.read_tokenizer(path)).count() == 0


def test_mixture_meets_capped_targets(odd_documents, no_documents):
    rows = mixture.mix_sources(odd_documents).collect()
    sizes = Counter()
    for r in odd_documents.collect():
        sizes[r.source] += len((r.text or "").split())
    weights = {"s": 5, "t": 2, None: 1}
    open_, left, target = set(weights), sum(sizes.values()), {}
    while over := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 3 * sizes[s]}:
        target |= {s: 3 * sizes[s] for s in over}
        left, open_ = left - sum(3 * sizes[s] for s in over), open_ - over
    target |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    by_target = Counter()
    for r in rows:
        assert r.taken <= 3 * r.size
        by_target[round(r.target, 6)] += r.taken
    assert all(abs(by_target[round(t, 6)] - t) <= 1 for t in target.values())
    repeated = mixture.repeat_documents(odd_documents)
    assert repeated.columns == odd_documents.columns
    assert sum(len(r.text.split()) for r in repeated.collect()) == sum(r.taken for r in rows)
    assert mixture.mix_sources(no_documents).count() == 0


def test_shards_are_gapless_and_stable(odd_documents, no_documents):
    rows = shards.assign_shards(odd_documents, "doc_id", "text", [1, 1, 2]).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = odd_documents.sparkSession.range(8000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    share = {r.shard: r["count"] / 8000 for r in shards.assign_shards(many, "doc_id", "text", [1, 1, 2]).groupBy("shard").count().collect()}
    assert abs(share[0] - 0.25) < 0.03 and abs(share[2] - 0.5) < 0.03
    assert shards.assign_shards(no_documents, "doc_id", "text", [1.0]).count() == 0


def test_token_counts_across_blocks(spark, scratch):
    lengths = [0, 5, 1000, 3, 0, 70]
    rows = [(np.arange(1, n + 1, dtype="<u2").tobytes(),) for n in lengths]
    separators.write_token_files(spark.createDataFrame(rows, "ids binary").coalesce(1), f"{scratch}/flat", 50256, 2)
    for block in (64, 1 << 20):
        blocks = separators.read_token_blocks(spark, f"{scratch}/flat", block)
        found = separators.document_token_counts(blocks, 50256, 2).orderBy("document").collect()
        assert [r.n_tokens for r in found] == lengths and [r.document for r in found] == list(range(6))
        assert all(r.closed for r in found)
    tail = spark.createDataFrame([("f", 8, 0, b"\x01\0\x50\xc4"), ("f", 8, 4, b"\x02\0\x03\0")], "file string, size long, at long, data binary")
    assert [(r.n_tokens, r.closed) for r in separators.document_token_counts(tail, 50256, 2).orderBy("document").collect()] == [(1, True), (2, False)]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(2)], "extra") for i in range(300)]
    rows += [(300 + i, rows[7][1], None) for i in range(40)]  # ties
    rows += [(400, None, ""), (420, [None] * 8, ""), (440, [float("nan")] * 8, ""), (460, [0.0] * 8, ""), rows[20]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def nearest(rows, query, k):
    own = dict(rows)[query]
    return sorted(((-float(np.dot(own, v)), i) for i, v in rows if i != query))[:k]


def test_exact_search_equals_brute_force(vectors):
    whole = F.transform("embedding", lambda x: F.when(~F.isnan(x), F.floor(x.cast("double") * 100)))
    found = segments.nearest_by_product(vectors, whole, F.col("vec_id") % 20 == 0, k=10).collect()
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 100)) for i, v in {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id < 400 or r.vec_id == 460}.items()]
    for query in (i for i, _ in rows if i % 20 == 0):
        own = sorted((r.rank, r.vec_id, -r.score) for r in found if r.query_id == query)
        assert [(s, i) for _, i, s in own] == nearest(rows, query, 10)


def test_graph_search_recall(vectors):
    found = graph.nearest_by_graph(vectors, "embedding", F.col("vec_id") % 20 == 0, k=20).collect()
    rows = [(i, np.array(v)) for i, v in {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id < 400}.items()]
    hits = [len({i for _, i in nearest(rows, q, 20)} & {r.vec_id for r in found if r.query_id == q}) for q, _ in rows if q % 20 == 0]
    assert np.mean(hits) >= 18 and not {r.query_id for r in found} & {400, 420, 440, 460}


@pytest.fixture(scope="module")
def uneven_vectors(spark):
    """Several shards of unit vectors, and a few that are very long."""
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(17_000, 6))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[[5, 500, 900]] *= [[1e4], [1e8], [1e20]]
    rows[901, 0] = -1e20
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    return rows, table


def test_graph_search_with_long_vectors(uneven_vectors):
    rows, table = uneven_vectors
    found = {}
    for r in graph.nearest_by_graph(table, "embedding", F.col("vec_id") % 500 == 0, k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for query in range(0, len(rows), 500):
        score = rows @ rows[query]
        score[query] = -np.inf
        hits.append(len(found[query] & set(np.argsort(-score)[:10].tolist())))
    assert len(hits) == 34 and np.mean(hits) >= 9


def test_exact_search_with_large_vectors(uneven_vectors):
    rows, table = uneven_vectors
    scaled = np.floor(rows * 1024)
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < 1e12, F.floor(x * 1024).cast("double")).otherwise(x * 1024))
    found = segments.nearest_by_product(table.where("vec_id not in (900, 901)"), whole, F.col("vec_id") % 1000 == 7, k=5).collect()
    kept = [i for i in range(len(rows)) if i not in (900, 901)]
    exact = scaled[kept].astype(np.int64)
    for query in range(7, len(rows), 1000):
        score = exact @ scaled[query].astype(np.int64)
        order = [i for i in np.lexsort((kept, -score)) if kept[i] != query][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n, kept[i], int(score[i])) for n, i in enumerate(order, 1)]
    with pytest.raises(Exception, match="does not fit a long"):
        segments.nearest_by_product(table, whole, F.col("vec_id") % 1000 == 7, k=5).collect()


def test_vector_searches_of_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for search in (graph.nearest_by_graph, segments.nearest_by_product):
        assert search(none, "embedding", F.col("vec_id") % 2 == 0).count() == 0


def test_classifiers_on_held_out_documents(spark, words, odd_documents, no_documents):
    draw = random.Random(6)
    text = lambda pool, extra="": " ".join([*[draw.choice(pool) for _ in range(50)], extra])
    rows = [(i, text(words, "wicked " * 25 if i % 4 == 0 else ""), "a" if i % 2 else "b", None, None, 0.0, 0) for i in range(400)]
    rows = [(i, t if lang == "a" else t.translate(str.maketrans("abcde", "vwxyz")), lang, *rest) for i, t, lang, *rest in rows]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labels = documents.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    for scores in (toxicity.score_toxicity(documents, labels), quality.score_quality(documents, quality.learn_quality(documents, labels), 0.5)):
        held_out = scores.where("doc_id >= 300").collect()
        assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.95
        assert all(0 <= r.score <= 1 for r in held_out)
    model = language.learn_languages(documents, documents.where("doc_id < 300").select("doc_id", F.col("lang").alias("label")))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(documents, model).collect()}
    assert np.mean([found[i] == ("a" if i % 2 else "b") for i in range(300, 400)]) > 0.95
    odd = {r.doc_id: r for r in language.identify_languages(odd_documents, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {3, 4, 5, 8}
    assert language.label_languages(odd_documents, model).columns == odd_documents.columns
    assert toxicity.score_toxicity(odd_documents, labels.limit(0)).count() == odd_documents.count()
    votes = quality.learn_quality(documents, labels)
    assert quality.score_quality(odd_documents, votes).count() == odd_documents.count()
    assert quality.keep_good(no_documents, votes).count() == 0


def test_signs_beyond_ascii_are_no_language(spark):
    texts = ["25 €", "•", "— 5 –", "★★★", "🙂", "١٢٣", "", None, "chat €", "é", "猫", "кот 5"]
    model = language.fit_languages(pa.table({"text": ["the cat sat", "le chat — 5 €"], "label": ["en", "fr"]}))
    found, score = model.predict(pa.array(texts))
    assert [x == "und" for x in found] == [s == 0 for s in score] == [True] * 8 + [False] * 4
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = language.label_languages(documents, spark.sparkContext.broadcast(model))
    assert {r.doc_id for r in kept.collect()} == {8, 9, 10, 11}


def naive_phrases(text, sample):
    """Greedy longest matches of the bytes of `text`; an unseen byte is a phrase."""
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_are_longest_matches(words):
    draw = random.Random(12)
    samples = {"a": "the cat sat on the mat", "b": "le chat noir était là"}
    model = language.fit_languages(pa.table({"text": list(samples.values()), "label": list(samples)}))
    texts = ["the cat was there", "Le Chat était noir", "", None, "q", "42 cats!", "猫が mat", " ".join(draw.choice(words) for _ in range(150))]
    read = lambda t: bytes(language._READ[np.frombuffer((t or "").encode(), np.uint8)])
    wanted = [[naive_phrases(read(t), read(s)) for s in samples.values()] for t in texts]
    assert model.phrases(pa.array(texts)).tolist() == wanted
    long = pa.array(["the cat sat " * 1000])  # stretches are parsed apart
    cuts = [read("the cat sat " * 1000)[i : i + language.STRETCH] for i in range(0, 12_000, language.STRETCH)]
    assert model.phrases(long)[0, 0] == sum(naive_phrases(c, read(samples["a"])) for c in cuts)


def test_languages_without_blanks():
    draw = random.Random(13)
    syllables = {k: ["".join(draw.choice(letters) for _ in range(3)) for _ in range(60)] for k, letters in {"x": "かきくけこさし", "y": "こさしすせそた"}.items()}
    sentence = lambda k: "このこの" * 8 + "".join(draw.choice(syllables[k]) for _ in range(40))  # made up; all open alike
    texts = [(k, sentence(k)) for k in "xy" * 100]
    model = language.fit_languages(pa.table({"text": [t for _, t in texts[:100]], "label": [k for k, _ in texts[:100]]}))
    found, _ = model.predict(pa.array([t for _, t in texts[100:]]))
    assert np.mean([a == k for a, (k, _) in zip(found, texts[100:], strict=True)]) > 0.95


def test_language_model_survives_sending():
    sample = pa.table({"text": ["the cat sat", "le chat noir", "x"], "label": ["en", "fr", "en"]})
    model = language.fit_languages(sample)
    sent = pickle.loads(pickle.dumps(model))
    assert sent.languages == model.languages and (sent.codes == model.codes).all()
    assert (sent.steps == model.steps).all()


def test_long_batches_are_encoded_in_small_slices():
    class Counting:
        known, chunks, largest = {}, {}, 0

        def encode(self, texts, special):
            self.largest = max(self.largest, sum(map(len, texts)))
            return [b""] * len(texts)

    encoder, texts = Counting(), ["word " * 200] * 3_000
    batch = pa.RecordBatch.from_arrays([pa.array(range(3_000)), pa.array(texts)], ["doc_id", "text"])
    found = [key for keys, _ in bpe.encoded_batches([batch], encoder, True) for key in keys.to_pylist()]
    assert found == [*range(3_000)] and encoder.largest <= 500_000
