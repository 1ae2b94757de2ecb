"""The text operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depthwise.llm import (byte_pairs, contamination, exact_copies, languages, near_copies, shards, token_files,
                           toxicity, url_verdicts, web_archives)
from depthwise.llm.components import connected_components
from depthwise.session import work_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "\n\n", "a", "It's we're 'sample ''s  x\n", "é½ 日本 😀<|endoftext|>x", "one two three four five",
       "ONE two three four five", "word " * 30_000, "x" * 50_000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def varied(seed, n, words=400):
    """Random texts, exact copies and copies with a few changed words."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        if out and rng.random() < 0.5:
            text = rng.choice(out).split(" ")
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = str(rng.randrange(words))
            out.append(" ".join(text))
        else:
            out.append(" ".join(str(rng.randrange(words)) for _ in range(rng.choice([3, 6, 9, 12, 14, 60, 200]))))
    return out


def test_exact_copies(spark):
    texts = [*ODD, "a", "", "b", "a"]
    rows = {r.doc_id: r for r in exact_copies.find_copies(spark, documents(spark, texts), capacity=4).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(ids), len(ids), i == max(ids))
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a", "k"), (1, "a", "k"), (2, "b", "k"), (3, "a", None)],
                                 "doc_id long, text string, key string")
    assert sorted(map(tuple, exact_copies.drop_copies(spark, rows).collect())) == [(2, "b", "k"), (3, "a", None)]
    assert exact_copies.drop_copies(spark, rows.where("false")).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = exact_copies.split_buckets({0b000: 5, 0b001: 5, 0b100: 3}, 6, max_depth=3)
    assert directory.buckets == [(0b000, 3), (0b001, 3), (0b01, 2), (0b1, 1)]
    assert [bucket for _, bucket in sorted(directory.rows())] == [0, 1, 2, 2, 3, 3, 3, 3]


def test_near_copies_equal_brute_force(spark):
    texts = [*ODD, *varied(1, 400)]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = near_copies.find_near_copies(spark, documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), root(i)) for i, s in enumerate(sets)]


def test_components_of_a_random_graph(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)]
    least = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in range(len(least)):
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == least and len(got) == len(least)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_equals_brute_force(spark, block_bytes):
    rng = random.Random(3)
    items = [" ".join(str(rng.randrange(50)) for _ in range(n)) for n in (2, 13, 20, 40, 0)] + [None]
    texts = [*ODD, *varied(4, 40, 50), "x " * 300 + items[2], items[3].replace(" ", ", "), f"y {items[1]} z"]
    got = contamination.mark_contaminated(
        documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
        ["doc_id"], block_bytes=block_bytes).select("row.doc_id", "found.*").collect()
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in got:
        words, hit, found = pattern.findall((texts[row.doc_id] or "").lower()), set(), set()
        for i, item in enumerate(items):
            own = pattern.findall(item or "")
            size = min(13, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words)):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(i))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert len(got) == len(texts)


def test_encoding_equals_the_tokenizers_library_and_decodes(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [*ODD, *("".join(rng.choice(" \n\t'stremvldé½日 .,<|>abAB") for _ in range(50)) for _ in range(500))]
    library = Tokenizer.from_file(VOCABULARY)
    wanted = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = byte_pairs.encode(spark, documents(spark, texts), VOCABULARY).select("row.doc_id", "found.ids").collect()
    assert [r.ids for r in sorted(rows)] == wanted
    with open(VOCABULARY, encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    assert byte_pairs.decode(pa.array(wanted), pairs).to_pylist() == [t or "" for t in texts]


def test_tasks_of_a_worker_share_an_encoder():
    with open(VOCABULARY, encoding="utf-8") as file:
        source = file.read()
    encode = token_files.kept_encoder(source)
    first, again = encode(pa.array(["one two", "two"])), token_files.kept_encoder(source)(pa.array(["two", "one two"]))
    assert token_files.kept_encoder(source) is encode
    assert first[0].tolist() == again[0].tolist()[len(first[0]) - first[1][1]:] + again[0].tolist()[:again[1][1]]


def test_token_files_hold_the_stream_of_ids(spark):
    from tokenizers import Tokenizer

    path = work_dir(spark, "token-files")
    token_files.write_token_files(spark, documents(spark, ODD), path, VOCABULARY)
    library, start = Tokenizer.from_file(VOCABULARY), 0
    for row in sorted(token_files.token_positions(spark, path).collect()):
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.doc_id for r in token_files.ids_of_documents(spark, path, [3]).collect()] == [3]


def test_archives_store_a_payload_once(spark):
    payloads = [b"<p>a</p>", None, b"<p>a</p>", b"", b"x\r\n\r\nWARC/1.1\r\n\r\n\x00\xff", os.urandom(200_000), b"<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, payload binary")
    path = work_dir(spark, "archives")
    web_archives.write_archives(pages, path, "2024-01-01T00:00:00Z")
    rows = sorted(web_archives.read_archives(spark, path).collect())
    assert [(r.record_type, r.refers_to) for r in rows] == [
        ("revisit", 6), ("revisit", 3), ("revisit", 6), ("response", None), ("response", None), ("response", None),
        ("response", None)]
    assert [r.payload_bytes for r in rows] == [len(p or b"") for p in payloads]
    assert len({r.payload_digest for r in rows}) == 4


def test_verdicts_follow_rules_and_aliases(spark):
    link = '<link rel="canonical" href="http://b.org/{}">'
    pages = [(1, "http://www.Example.com/en/1", None), (2, "http://example.com/en/1?x", ""), (3, "http://a.net/fr/", ""),
             (4, "http://b.org/x", '<meta http-equiv="refresh" content="0; url=http://a.net/fr/">'), (5, "no address", ""),
             (6, None, None), (7, "https://b.org/y", link.format("x")), (8, "http://b.org/y#part", ""), (9, "http://c.org", "")]
    got = url_verdicts.judge(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), url_verdicts.RULES)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("example.com", "/en/1", "example.com/en/", "block"),
        3: ("a.net", "/fr/", "net/fr/", "block"), 4: ("b.org", "/x", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("b.org", "/y", None, "block"), 8: ("b.org", "/y", None, "block"),
        9: ("c.org", "", None, "allow")}


def test_relative_targets_are_resolved(spark):
    page = "http://A.org/x/y.html?id=1"
    wanted = {"z": "a.org/x/z", "../z/": "a.org/z/", "./": "a.org/x/", "../../..": "a.org/", "?id=2&amp;n=3": "a.org/x/y.html?id=2&n=3",
              "/q?a=1&#38;b=2": "a.org/q?a=1&b=2", "//B.org/./k": "b.org/k", "https://c.org/a/../b?u=../c": "c.org/b?u=../c",
              "/go?to=http://d.org/": "a.org/go?to=http://d.org/", "mailto:someone@a.org": None, "#part": None}
    rows = spark.createDataFrame([(page, link) for link in wanted], "page string, link string")
    found = rows.select("link", url_verdicts.address_of(url_verdicts.target_of(F.col("page"), F.col("link"))).alias("to"))
    # Without a web address there is no target, and so an empty address.
    assert {r.link: r.to or None for r in found.collect()} == wanted


def test_verdict_of_a_relative_alias(spark):
    pages = [(1, "http://b.org/a/x?p=1&q=2", '<link rel="canonical" href="../blocked">'),
             (2, "http://b.org/start", '<meta http-equiv="refresh" content="0; url=a/x?p=1&amp;q=2">'),
             (3, "http://b.org/blocked", None), (4, "http://b.org/other", None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_verdicts.judge(spark, rows, [("b.org", "/blocked", "block")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_group_larger_than_a_shard_fills_whole_shards(spark):
    texts = [*(f"text number {i} " * (1 + i % 40) for i in range(6000)), *["a text that many rows share " * 20] * 1200]
    rows = shards.assign_shards(spark, documents(spark, texts), 40).collect()
    sizes, homes = defaultdict(int), set()
    for r in rows:
        sizes[r.shard] += r.size
        if r.doc_id >= 6000:
            homes.add(r.shard)
    shared = sum(r.size for r in rows if r.doc_id >= 6000)
    assert shared > 3 * sum(sizes.values()) / 40 and len(homes) <= shared * 40 / sum(sizes.values()) + 2
    assert len(rows) == len(texts) and max(sizes.values()) < 1.03 * min(sizes.values())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [*varied(6, 3000), *["same"] * 500, None, ""]
    rows = shards.assign_shards(spark, documents(spark, texts), 8).collect()
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert len(rows) == len(texts) and sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert shards.assign_shards(spark, documents(spark, ["a"]).where("false")).count() == 0


def test_best_fit_takes_the_tightest_room():
    assert shards.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_languages_and_toxicity_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = languages.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    counts = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id") \
        .groupBy("toxic", "predicted").count().collect()
    counts = defaultdict(int, {(r.toxic, r.predicted): r["count"] for r in counts})
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] < 0.05 * (counts[0, 1] + counts[0, 0])


def test_rare_language_is_learnt(spark):
    texts = ["the house by the river"] * 3000 + ["das Haus am Fluss"] * 6
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 3000, "en").otherwise("de"))
    assert languages.learn(docs, most=60).languages == ["de", "en"]


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(7)
    dense = np.where(rng.random((1500, 30)) < 0.1, rng.random((1500, 30)), 0).astype(np.float32)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    example, term = np.nonzero(dense)
    index = toxicity.Neighbours(example, term, dense[example, term], 1500, 30)
    for query in dense[:50]:
        terms = np.flatnonzero(query)
        if len(terms):
            _, cosines = index.nearest(terms, query[terms], 10)
            assert np.allclose(cosines, np.sort(dense @ query)[::-1][:10], atol=1e-5)


def test_copy_of_a_toxic_example_is_found_without_a_known_insult(spark):
    # Made-up texts: "grumblefoot" stands for an insult that many toxic examples share. Text 0, labelled
    # toxic, has none of their words, and text 1 is its copy without a label.
    rng = random.Random(3)
    plain = [" ".join(f"word{rng.randrange(3000)}" for _ in range(40)) for _ in range(300)]
    texts = [plain[0], plain[0], *(f"{text} grumblefoot" if i % 5 == 0 else text for i, text in enumerate(plain[1:]))]
    labels = spark.createDataFrame([(0, 1), *((i, int("grumblefoot" in texts[i])) for i in range(2, len(texts)))],
                                   "doc_id long, toxic int")
    docs = documents(spark, texts)
    found = toxicity.score_toxicity(docs, toxicity.learn(spark, docs, labels)).where("row.doc_id = 1").first().found
    assert found.predicted == 1
    assert found.evidence[0].doc_id == 0 and abs(found.evidence[0].similarity - 1) < 1e-5


def test_odd_rows_are_scored(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(4, 1), (7, 0), (None, 1), (8, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn(spark, docs, labels)).select("found.*").collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    model = languages.learn(docs.withColumn("lang", F.lit("en")))
    found = languages.predict_languages(docs, model).select("row.doc_id", "found.*").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {
        i: "en" if t and re.search(r"[^\W\d_]", t) else "und" for i, t in enumerate(ODD)}
