"""Corpus operators against plain-Python answers on small tables that the tests make up.

The tables hold null and empty texts, copies, texts shorter than a window and a column
named like one of the operator's own."""

import hashlib
import io
import math
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulanet.llm.archives import read_archives, stored_members, write_archives
from aulanet.llm.components import connected_components
from aulanet.llm.fingerprints import fingerprint_documents, fingerprints, likeness, with_next
from aulanet.llm.mixing import mix_sources
from aulanet.llm.near_duplicates import near_duplicates
from aulanet.llm.neighbours import nearest_neighbours
from aulanet.llm.packing import Encoder, cut_documents, pack_pieces, plan_sequences
from aulanet.llm.quality import judge_documents, label_model
from aulanet.llm.repeated_passages import remove_repeated_passages
from aulanet.llm.url_rules import judge_urls
from corpus_pipeline import distinct_documents, mixed_sources

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, n_words string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """80 invented texts: random words, a shared passage, near copies and exact copies."""
    rnd = random.Random(5)
    some = lambda n: [rnd.choice("abcdeé") * rnd.randint(1, 3) + rnd.choice("xyz") + str(rnd.randint(0, 60)) for _ in range(n)]
    shared = some(50)
    texts = [" ".join(some(rnd.randint(1, 30)) + (shared if k % 7 == 0 else []) + some(rnd.randint(5, 90))) for k in range(60)]
    near = [" ".join([*words_of(texts[9]), f"end{k}"]) for k in range(12)]
    return [None, "", "  \n", "one", *texts, *near, texts[1], texts[1], texts[2] + " "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "b", "a", "é"][k % 4], "own") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def test_repeated_passages(docs, texts):
    seen = Counter(tuple(w[k : k + 35]) for w in map(words_of, texts.values()) for k in range(len(w) - 34))
    for r in remove_repeated_passages(docs, single_spaced=True).collect():
        words = words_of(texts[r.doc_id])
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.text == (None if texts[r.doc_id] is None else " ".join(w for k, w in enumerate(words) if k not in gone))


def test_near_duplicates(docs, texts):
    sets = {k: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for k, t in texts.items()}
    own = {k: k for k in sets}
    for _ in range(3):  # links pass the smallest id on
        for a in sets:
            for b in sets:
                if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    own[a] = own[b] = min(own[a], own[b])
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == own


def test_near_duplicates_that_meet_only_in_large_groups(spark):
    """300 invented texts share a passage.  Only two have so few words of their own that they are near-duplicates."""
    passage = [f"shared{k}" for k in range(200)]
    rows = [(k, " ".join(passage + [f"own{k}x{j}" for j in range(16 if k in (120, 250) else 60)])) for k in range(300)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), leaders=2).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: 120 if k == 250 else k for k in range(300)}


def test_near_duplicates_with_unequal_repeats(spark):
    """Pairs of invented texts with a similarity of 0.83; one text of each has half of the shared words 30 times."""
    rows = []
    for k in range(60):
        line, rest = [f"a{k}x{j}" for j in range(60)], [f"b{k}x{j}" for j in range(60)]
        rows += [(2 * k, " ".join(line + rest + [f"c{k}x{j}" for j in range(10)])), (2 * k + 1, " ".join(line * 30 + rest + [f"d{k}x{j}" for j in range(10)]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k - k % 2 for k in range(120)}


def test_fingerprints(docs, texts):
    order = sorted(texts)
    after = dict(zip(order, order[1:] + order[:1]))
    rows = fingerprint_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own, following = texts[r.doc_id] or "", texts[after[r.doc_id]] or ""
        assert r.n_chars == len(own)
        assert r.edited_sha256 == hashlib.sha256(with_next(own, following).encode()).hexdigest()
    assert len({r.fingerprint for r in rows if texts[r.doc_id] == texts[5]}) == 1


def test_equal_parts_share_names_at_any_offset():
    rnd = random.Random(1)
    part, a, b = ("".join(rnd.choice("abcdef ") for _ in range(n)) for n in (4000, 37, 500))
    one, two, other = fingerprints([(a + part).encode(), (part + b).encode(), (b * 8).encode()])
    assert likeness(one, two) > 0.6 > 0.1 > likeness(one, other)
    assert likeness(*fingerprints([b"", b""])) == 1


def test_mix_meets_targets(docs, texts):
    rows = mix_sources(docs, parts=4).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = [None, "b", "a", "é"][r.doc_id % 4]
        assert r.size == len(words_of(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    weights, total = {"a": 5, "b": 2, "é": 1, None: 5}, 1.5 * sum(sizes.values())
    level = next(x / 100 for x in range(10**8) if sum(min(2 * sizes[s], weights[s] * x / 100) for s in sizes) >= total - 0.1)
    for s in sizes:
        assert target[s] == pytest.approx(min(2 * sizes[s], weights[s] * level), abs=0.2)
        assert abs(taken[s] - target[s]) <= 1


def test_mix_is_what_comes_before_the_cut_in_finish_order(docs):
    """Every word of every pass has a finish time; the first ones that use up the total are the mix."""
    rows = mix_sources(docs, parts=4).collect()
    queues, sent = {}, []
    for r in sorted((r for r in rows if r.size), key=lambda r: r.finish):
        queues.setdefault([None, "b", "a", "é"][r.doc_id % 4], []).append(r)
    for queue in queues.values():
        words = [r.doc_id for r in queue for _ in range(r.size)] * 2
        sent += [((place + 1) / queue[0].target, doc) for place, doc in enumerate(words)]
    total = round(1.5 * sum(r.size for r in rows))
    mix = Counter(doc for _, doc in sorted(sent)[:total])
    wrong = {r.doc_id: r.taken - mix[r.doc_id] for r in rows if r.taken != mix[r.doc_id]}
    assert len(wrong) <= len(queues) and all(abs(x) == 1 for x in wrong.values())  # a source's last word may fall on either side


def test_url_rules(spark):
    rules = spark.createDataFrame([("block", "net", "/"), ("allow", "x.net", "/en/"), ("block", "com", "/de/")], "verdict string, host string, path string")
    urls = ["https://a.x.NET/en/1?q", "http://x.net/de", "ftp://other.com/de/x#y", "http://net", "nothing", None, "http://xnet/", "http://x.net/de"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.x.net", "/en/1", "x.net/en/", "allow"), ("x.net", "/de", "net/", "block"), ("other.com", "/de/x", "com/de/", "block"), ("net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("xnet", "/", None, "allow"), ("x.net", "/de", "net/", "block"),
    ]
    assert {r.verdict for r in judge_urls(spark.createDataFrame([(1, urls[0])], "page_id long, url string"), rules.limit(0)).collect()} == {"allow"}


def test_hosts_of_any_length(spark):
    rules = spark.createDataFrame([("block", "b.net", "/"), ("allow", "org", "/")], "verdict string, host string, path string")
    urls = ["http://" + "a." * 100_000 + "b.net/x", "http://" + "a." * 100_000 + "net/x", "http://" + "a" * 100_000 + ".org/"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, default="none").orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [("b.net/", "block"), (None, "none"), ("org/", "allow")]


def test_equal_vectors_rank_by_key(spark):
    rnd = np.random.default_rng(3)
    same = [float(x) for x in rnd.standard_normal(31)]
    table = spark.createDataFrame([(k, same) for k in range(1003)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, table.filter("vec_id = 1"), k=4).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [0, 2, 3, 4] and len({r.score for r in rows}) == 1


def test_components_match_a_plain_search(spark):
    rnd = random.Random(8)
    links = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(230)] + [(k, k + 1) for k in range(500, 560)] + [(7, 7), (600, 601), (601, 600)]
    name = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in name:
        for a, b in links:
            if a != b:
                name[a] = name[b] = min(name[a], name[b])
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in rows) == sorted(name.items())


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(2)
    vectors = [(k, [float(x) for x in rnd.standard_normal(8)]) for k in range(300)] + [(300, None), (301, [0.0] * 8), (302, [math.nan] * 8), (303, [None] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=5).collect()
    sound = np.array([v for _, v in vectors[:300]], np.float32).astype(float)
    for q in range(0, 300, 20):
        scores = sound @ sound[q]
        scores[q] = -math.inf
        assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == np.argsort(-scores)[:5].tolist()


def test_archives_keep_every_page(spark, tmp_path):
    html = ["<p>é" + "x" * 200, None, "short", "<p>é" + "x" * 200, "short", "<p>é" + "x" * 200]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://h/{k}\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    packages = write_archives(pages.repartition(2), str(tmp_path / "a"), package_bytes=300)
    rows = {int(r.record_id): r for r in read_archives(spark, packages).collect()}
    assert [rows[k].record_type for k in range(6)] == ["response", "response", "response", "revisit", "response", "revisit"]
    assert [rows[k].refers_to for k in (3, 5)] == ["0", "0"]
    for k, h in enumerate(html):
        assert rows[k].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() and rows[k].payload_bytes == len((h or "").encode())


def test_wide_zip_directories():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for k in range(66_000):  # more members than the plain end record can count
            package.writestr(str(k), b"%d" % k)
    start, length = stored_members(file, len(file.getvalue()))["65999"]
    assert file.getvalue()[start : start + length] == b"65999"


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_packing(docs, texts):
    encoder = Encoder(TOKENIZER)
    odd = ["a  b\n\nc", "it's <|endoftext|> x", "日本 é́!", " lead", "trail \t"]
    assert [e.tolist() for e in encoder.encode(odd)] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    rows = pack_pieces(cut_documents(docs, TOKENIZER, capacity=64), capacity=64).collect()
    for k, text in texts.items():
        own = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == k)
        assert np.frombuffer(own, "<u4").tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and sum(ends.values()) >= 0.97 * 64 * len(ends)
    assert len(plan_sequences(np.zeros(65, int), 64)) == 0


def test_quality_learns_from_weak_labels(spark):
    """Invented junk (shouting, symbols) and invented abuse, marked by a made-up word."""
    rnd = random.Random(3)
    plain = lambda n: [rnd.choice("abcdefgh") + rnd.choice("aeiou") + rnd.choice("lmnrst") * 2 for _ in range(n)]
    rows = []
    for k in range(900):
        words = plain(60)
        if k % 9 == 0:
            words = [w.upper() + "!!" for w in words]
        elif k % 9 == 1:
            words[5:6] = ["zounderling", "blimbast"]
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    examples = spark.createDataFrame([(k, int(k % 9 == 1)) for k in range(0, 900, 2)], "doc_id long, toxic int")
    kept = {r.doc_id: r.keep for r in judge_documents(docs, examples).collect()}
    right = sum(kept[k] == (k % 9 > 1) for k in range(900))
    assert right >= 890 and len(kept) == 902
    assert label_model({0: 900, 3: 100}, 2)[3] > 0.9


def test_short_junk_is_found(spark):
    """Invented texts; every ninth is made-up junk, full of symbols, and half of all have only three words."""
    rnd = random.Random(4)
    rows = []
    for k in range(900):
        words = [rnd.choice("abcdefgh") + rnd.choice("aeiou") + rnd.choice("lmnrst") * 2 for _ in range(60 if k % 2 else 3)]
        rows.append((k, " ".join(w + "*#" if k % 9 == 0 else w for w in words)))
    rows += [(900, "NATO"), (901, "bye bye")]
    kept = {r.doc_id: r.keep for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {k: k % 9 > 0 or k == 900 for k in range(902)}


def test_stages_take_null_and_repeated_ids(spark):
    """Invented texts: an id with one text twice, an id with two texts, rows without an id, one of them a copy."""
    a, b, c, d, e = (" ".join(f"{x}{k}" for k in range(50)) for x in "abcde")
    docs = spark.createDataFrame([(1, a), (1, a), (2, b), (2, c), (None, d), (None, e), (None, b)], "doc_id long, text string").withColumn("source", F.lit("own"))
    kept = distinct_documents(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (2, b), (2, c), (None, d), (None, e)])
    mixed = Counter((r.doc_id, r.text) for r in mixed_sources(spark, docs, "").collect())
    assert set(mixed) == {(r.doc_id, r.text) for r in docs.collect()}
    assert 2 <= mixed.pop((1, a)) <= 4 and max(mixed.values()) <= 2
