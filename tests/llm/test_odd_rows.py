"""Every corpus operator on small invented rows: nulls, empty and long texts, repeats, clashing columns, no rows at all."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from regiopanel.llm import ann, byte_bpe, exact_dedup, near_dedup, packing, sharding, span_dedup, suffix_array, toxicity, url_filter, warc

CLASHING = "kept string, node string, bucket int, shard int, row string, id int"
SCHEMA = f"doc_id long, text string, source string, {CLASHING}"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base, shared = _text(1, 120), _text(2, 90)
    edited = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, edited, base.replace(" ", " \n\t"), base.upper(), None, "", " ", "one two", "One  two", _text(3, 30) + " " + shared,
             shared + " " + _text(4, 200), "line again\n" * 200, _text(5, 20_000), "é" * 500, _text(6, 40)]
    found = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", None, i, 1, "y", None) for i, t in enumerate(texts)]
    return [*found, found[0], found[-1], (None, base, "s1", "x", None, 0, 1, "y", None), (None, _text(7, 50), None, None, None, 0, 1, "y", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup(docs, none, rows):
    def same(text):
        return hashlib.sha256(re.sub("[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()

    sizes = Counter(same(r[1]) for r in rows)
    for bits in (1, 1 << 28):  # a filter too small for its input changes nothing
        got = exact_dedup.mark_duplicates(docs, max_filter_bits=bits).collect()
        assert len(got) == len(rows) and Counter(r.text_sha256 for r in got if r.kept) == Counter(set(sizes))
        assert all(r.group_size == sizes[r.text_sha256] for r in got)
        assert all(r.keep_id == min((x[0] for x in rows if same(x[1]) == r.text_sha256 and x[0] is not None), default=None) for r in got)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)
    assert exact_dedup.mark_duplicates(none).count() == 0


def test_similar_documents(docs, none, rows):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), smallest[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    assert Counter(tuple(r) for r in near_dedup.similar_documents(docs).collect()) == want
    assert near_dedup.drop_similar(docs).columns == docs.columns
    assert near_dedup.similar_documents(none).count() == 0


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(5)
    for n in [*range(1, 60), 127, 128, 160, 500]:
        a = np.unique(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        drop = int(rng.integers(0, n // 5 + 1))
        b = a[np.sort(rng.permutation(len(a))[drop:])]
        owner, key = near_dedup.fragment_keys(np.concatenate((a, b)), np.array([len(a), len(b)]))
        assert 100 * len(b) < 80 * len(a) or set(key[owner == 0]) & set(key[owner == 1])


def test_large_group_of_edited_copies(spark):
    """Copies edited to different degrees: some link, directly or in chains, and most don't."""
    rng, base = random.Random(8), _text(8, 150).split()
    texts = []
    for i in range(240):
        words = list(base if i % 3 or not texts else texts[-1].split())
        for at in rng.sample(range(len(words)), rng.choice([0, 1, 3, 6, 10, 15])):
            words[at] = f"w{rng.random()}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 20 < len(set(component)) < 220
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_repeated_passages(docs, none, rows):
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    want = Counter()
    for row, t in zip(rows, data):
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                covered[i:i + 400] = True
        want[(row[0], len(t), bytes(np.frombuffer(t, np.uint8)[~covered]))] += 1
    got = span_dedup.remove_repeats(docs, carry=("kept", "node")).toDF("doc_id", "n_bytes", "spans", "left", "kept", "node")
    assert Counter((r.doc_id, r.n_bytes, bytes(r.left)) for r in got.collect()) == want
    assert span_dedup.remove_repeats(none).count() == 0


def test_frequent_line_in_many_surroundings(spark, monkeypatch, tmp_path):
    """What is compared at once stays near the size of a shard, and the result is exact."""
    line, passage = _text(31, 20), _text(32, 90)[:396]
    texts = [f"{_text(100 + i, 90)} {line} {_text(400 + i, 90)}" for i in range(60)]
    texts += [f"{_text(700 + i, 30)}{'xyz'[i % 3]}{passage}{'uvw'[i // 3 % 3]}{_text(800 + i, 30)}" for i in range(60)]
    texts += [texts[3][200:] + "!", texts[70], "ab" * 700]
    assert len(line) >= span_dedup.GRAM
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = {}
    for k, t in enumerate(texts):
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                covered[i:i + 400] = True
        want[k] = bytes(np.frombuffer(t.encode(), np.uint8)[~covered])
    most = 4000
    compare = span_dedup.repeated_starts

    def watched(pieces, length, copied=None):
        (tmp_path / uuid.uuid4().hex).write_text(str(sum(map(len, pieces))))
        return compare(pieces, length, copied)

    monkeypatch.setattr(span_dedup, "repeated_starts", watched)
    monkeypatch.setattr(span_dedup, "SHARD_BYTES", most)
    monkeypatch.setattr(span_dedup, "GRAM_BYTES", most, raising=False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in span_dedup.remove_repeats(docs.repartition(3)).collect()}
    held = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert got == want and 0 < max(held) < 5 * most, held


def test_repeats_have_one_row_for_each_text(spark, monkeypatch):
    """However often strings are filed again, a text's repeated ones come as a few runs that don't touch."""
    monkeypatch.setattr(span_dedup, "GRAM_BYTES", 2000)
    passage = _text(52, 90)
    texts = [(i, f"{_text(900 + i, 40)}{passage}{_text(950 + i, 40)}".encode(), 1) for i in range(20)]
    rows = spark.createDataFrame(texts, "node long, text binary, times int")
    got = {r.node: [tuple(x) for x in r.runs] for r in span_dedup.repeated_runs(rows, 400, 100).collect()}
    assert span_dedup.repeated_runs(rows, 400, 100).count() == len(got) == 20
    assert all(len(runs) == 1 and runs[0][1] - runs[0][0] >= len(passage) - 399 for runs in got.values())


def test_suffix_array():
    rng = random.Random(3)
    for _ in range(300):
        text = bytes(rng.choice(b"ab\xff\x00"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 60))) * rng.randint(1, 3)
        assert suffix_array.build(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_packing(docs, none, rows):
    sized = docs.withColumns({"length": F.octet_length("text"), "cluster": F.md5("text")})
    placed = packing.pack(sized, 1000).collect()
    lengths = Counter()
    for r in rows:
        lengths[r[0]] += len((r[1] or "").encode())
    total, used = Counter(), {}
    for p in placed:
        total[p.doc_id] += p.piece_length
        if p.sequence is not None:
            used.setdefault(p.sequence, []).append((p.sequence_start, p.sequence_start + p.piece_length, p.doc_id))
    assert +total == +lengths
    source = {r[0]: r[2] for r in rows if r[0] is not None}
    for pieces in used.values():
        pieces.sort(key=lambda x: x[:2])
        assert pieces[-1][1] <= 1000 and all(a[1] == b[0] for a, b in zip(pieces, pieces[1:])) and pieces[0][0] == 0
        sources = [source[d] for *_, d in pieces if source.get(d)]
        assert len(sources) == len(set(sources))
    assert packing.pack(none.withColumns({"length": F.lit(1), "cluster": F.lit("")}), 1000).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    placed = packing.best_fit([7, 6, 3, 4], [("a",), ("b",), ("a",), ("c",)], 10)
    where = {item: bin_ for item, _, _, bin_, _ in placed}
    assert where[3] == where[1] != where[0]  # 4 fits only beside 6
    assert where[2] not in (where[0],)  # 3 would fill the first bin but shares its source


def test_tokenizer_matches_the_library(spark, docs, none, rows):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_bpe.Tokenizer(spark, path)
    got = docs.select("text", tokenizer.encode(F.col("text")).alias("ids")).withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    for r in got:
        assert r.ids == own.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    assert none.select(tokenizer.encode(F.col("text"))).count() == 0
    codec = byte_bpe.Codec(open(path, "rb").read())
    for text in ("a" * 20_000, "  a\n b \u3000 c's 12\u00b2 ", "<|endoftext|>"):
        assert codec.encode(text).tolist() == own.encode_ordinary(text)


def test_tokenizer_holds_little_for_each_word():
    codec = byte_bpe.Codec(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("abcdefghijk", k=9)) for _ in range(20_000))
    tracemalloc.start()
    codec.encode(text)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 190 * 20_000


def test_url_filter(spark):
    urls = [None, "", "no-scheme.net/", "http://NET/", "https://a.b.net/x?y#z", "x://net", "http://subnet/", "http://example.net/en/1",
            "http://w.Example.net/en", "http://x.org/fr/?q", "http://x.org?/fr/", "http://a.net:80/", "http://\u00c4.net/"]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    blocked = {3: "net/", 4: "net/", 8: "net/", 9: "org/fr/", 12: "net/"}
    assert got == {i: (blocked[i], "block") if i in blocked else ("example.net/en/" if i == 7 else None, "allow") for i in range(len(urls))}
    assert url_filter.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(urls)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_warc_round_trip(spark):
    rows = [(1, "http://a/\r\nx y", "same"), (5, None, "same"), (3, "u", None), (4, "u", ""), (6, "u", "\u00e9" * 9), (None, "u", "same"), (2**60 + 1, "u", "big\r\n\r\nid")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, warc.new_folder(spark), frame_bytes=300)
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("revisit", 4), 4: ("response", None), 6: ("response", None),
        None: ("revisit", 5), 2**60 + 1: ("response", None)}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert got[page_id].payload_bytes == len(data)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    one = warc.read_records(index, spark.createDataFrame([(6,)], "page_id long")).collect()
    assert [bytes(r.payload).decode() for r in one] == ["\u00e9" * 9]
    assert warc.read_archives(warc.write_archives(pages.limit(0), warc.new_folder(spark))).count() == 0


def test_sharding(docs, none, rows):
    text = F.coalesce("text", F.lit(""))
    sized = docs.withColumns({"group": F.md5(text), "size": F.octet_length(text).cast("long") + 16})
    got = sharding.shard_by_bytes(sized, 3).collect()
    assert len(got) == len(rows) and all(len({r.shard for r in got if r.group == g}) == 1 for g in {r.group for r in got})
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(none.withColumns({"group": F.lit(""), "size": F.lit(1).cast("long")}), 3).count() == 0


def test_differencing_over_several_buckets(spark):
    groups = spark.range(3000).select(F.col("id").cast("string").alias("group"), (F.col("id") % 97 + 1).alias("bytes"))
    loads = sharding.assign_groups(groups, 7, bucket_groups=5).join(groups, "group").groupBy("shard").agg(F.sum("bytes").alias("b")).collect()
    assert len(loads) == 7 and max(r.b for r in loads) - min(r.b for r in loads) <= 97


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [None] * 8), (2003, [float("nan")] * 8), (None, [1.0] * 8)]
    table = ann.usable(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = ann.search(ann.build_index(table, 5, shard_vectors=200), table.filter("id % 50 = 0"), 5).collect()
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits, queries = np.array([i for i, _ in vectors]), 0, [i for i, _ in vectors if i % 50 == 0]
    for q in queries:
        score = np.where(ids == q, -2, np.round(unit @ unit[np.flatnonzero(ids == q)[0]], 12))
        best = ids[np.lexsort((ids, -score))[:5]].tolist()
        hits += len(set(best) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 5 * len(queries) and hits >= 0.9 * len(got)
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 1000] == [0, 1001, 1002, 1003, 1004]
    assert ann.search(ann.build_index(table.limit(0), 5), table.limit(0), 5).count() == 0


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(9)
    made_up = [(i, _text(i, rng.randint(5, 60)) + (" zorgle" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(1200)]
    table = spark.createDataFrame(made_up, "doc_id long, text string, toxic int")
    learn = ~toxicity.held_out(F.col("doc_id"))
    model = toxicity.train_from_labels(table.drop("toxic"), table.drop("text"), learn)
    score = model.score(toxicity.word_features(F.col("text")))
    got = table.filter(~learn).select("toxic", score.alias("score")).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(None,), ("",), ("123",)], "text string").select(score.alias("s")).collect()
    assert all(0 <= r.s < 0.7 for r in odd)
    blank = toxicity.train_from_labels(none.select("doc_id", "text"), table.drop("text").limit(0), learn)
    assert table.select(blank.score(toxicity.word_features(F.col("text")))).count() == 1200


def test_toxicity_sample_takes_one_row_for_each_id(spark):
    made_up = [(i % 40, f"text {i % 40} {_text(i % 40, 5)}", "x", 1) for i in range(400)] + [(None, "text none", "x", 1)] * 50
    docs = spark.createDataFrame(made_up, "id long, text string, _id string, order int")
    texts = docs.select("id", "text")
    assert len(toxicity._sample(texts, docs.select("id"), 1000)) == 40
    some = toxicity._sample(texts, docs.select("id"), 10)
    assert len(some) == 10 and all((a == b).all() for a, b in zip(some, toxicity._sample(texts.repartition(7), docs.select("id"), 10)))
    labels = spark.createDataFrame([(i, int(i < 5), "y") for i in range(40)], "doc_id long, toxic int, _id string")
    model = toxicity.train_from_labels(docs.withColumnRenamed("id", "doc_id"), labels, F.lit(True))
    assert docs.select(model.score(toxicity.word_features(F.col("text"))).alias("s")).filter("s between 0 and 1").count() == 450


def test_risk_is_minimised_as_by_a_plain_loop():
    rng = np.random.default_rng(8)
    positive = (rng.random((30, 6)) < [0.9, 0.5, 0.5, 0.1, 0.5, 0.5]).astype(np.float32)
    unlabelled = (rng.random((90, 6)) < [0.3, 0.5, 0.5, 0.5, 0.5, 0.5]).astype(np.float32)
    prior = 0.2

    def risk(w, bias):
        def loss(row, sign):
            return np.log1p(np.exp(-sign * (sum(a * b for a, b in zip(row, w)) + bias)))

        clean = sum(loss(r, -1) for r in unlabelled) / len(unlabelled) - prior * sum(loss(r, -1) for r in positive) / len(positive)
        return prior * sum(loss(r, 1) for r in positive) / len(positive) + max(clean, 0.0)

    weights, bias = toxicity.fit_weights(positive, unlabelled, prior)
    found = risk(weights, bias)
    assert found < risk(np.zeros(6), np.log(prior / (1 - prior)))
    for _ in range(60):  # no small step makes it clearly better
        assert found <= risk(weights + rng.normal(0, 0.05, 6), bias + rng.normal(0, 0.05)) + 2e-3


def test_directions_of_any_length_tie(spark):
    rng = np.random.default_rng(12)
    base = rng.normal(size=8)
    rows = [(i, (base * rng.uniform(0.001, 1e6)).tolist()) for i in range(1, 21)] + [(100 + i, rng.normal(size=8).tolist()) for i in range(100)]
    # Two directions at the same angle to the first axis, and the axis itself.
    rows += [(300, [1.0] + [0.0] * 7), (302, [0.99, 0.1] + [0.0] * 6), (301, [9.9, 0.0, 1.0] + [0.0] * 5)]
    table = ann.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = ann.search(ann.build_index(table, 5, shard_vectors=50), table.filter("id in (3, 20, 300)"), 5).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (3, 20, 300)}
    assert found[3] == [1, 2, 4, 5, 6] and found[20] == [1, 2, 3, 4, 5] and found[300][:2] == [301, 302]
    assert all(abs(r.score - 1) < 1e-12 for r in got if r.query_id == 20)


@pytest.mark.parametrize("length, most", [(9, 40), (60, 300), (60, 1 << 20)])
def test_repeats_of_any_length(spark, monkeypatch, length, most):
    """Short strings over few letters put nearly all text under frequent grams."""
    monkeypatch.setattr(span_dedup, "GRAM_BYTES", most)
    rng = random.Random(length)
    shared = "".join(rng.choices("ab", k=70))
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) + shared[rng.randint(0, 9):] * rng.randint(0, 2) for _ in range(40)]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    want = {}
    for k, t in enumerate(texts):
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            covered[i:i + length] |= seen[t[i:i + length]] > 1
        want[k] = bytes(np.frombuffer(t.encode(), np.uint8)[~covered])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: bytes(r.kept) for r in span_dedup.remove_repeats(docs, length=length).collect()} == want
