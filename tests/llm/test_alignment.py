"""Tokens of two tokenizers aligned, against the libraries' own ids and sets of byte positions. Texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from depthwise.llm.alignment import Aligner, _part, aligned_tokens, shared_ends, token_links

SCHEMA = "doc_id long, text string, row string, found int"
ODD = ["", None, " ", "a", "a ", "  two  spaces\n\n\n", "<|endoftext|> and <s> stay text", "It's 12,345 o'clock!\t\r\n", "▁ is not a space",
       "日本語のテキスト 🙂🙂", "é" * 40, "x" * 900, "ab " * 300, " non-breaking wide", "end<0x41>", "🙂", "\x00\x01"]


def expected(docs: list[tuple]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found, holders = {}, Counter()
    for doc_id, text in docs:
        own = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            b = second.encode(text)
            pieces = [second.id_to_piece(i) for i in b]
            b_bytes = [bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
            if b"".join(b_bytes) == (" " + text).encode():
                a_ends = np.cumsum([len(t) for t in a.tokens]).tolist()
                b_ends = np.cumsum([len(x) for x in b_bytes]).tolist()
                i = j = 0
                for cut in sorted(set(a_ends) & set(b_ends)):
                    i, j, before = a_ends.index(cut, i) + 1, b_ends.index(cut, j) + 1, (i, j)
                    own.append((a.ids[before[0] : i], b[before[1] : j]))
        found[doc_id] = own
        holders.update({(i, j) for x, y in own for i in x for j in y})
    most = {}
    for (i, _), n in holders.items():
        most[i] = max(most.get(i, 0), n)
    rows = {}
    for doc_id, own in found.items():
        links = [(i, j) for x, y in own for i in x for j in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        rows[doc_id] = (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links),
                        hashlib.sha256(text.encode()).hexdigest() if own else "",
                        sum(holders[link] == most[link[0]] for link in links), sum(holders[link] for link in links))
    return rows


def test_links_equal_those_of_the_libraries(spark, data_dir):
    rng = random.Random(3)
    alphabet = "aaeeiotnrs  \n.,'0123éüß🙂漢<>|"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    docs = list(enumerate(texts + texts[20:60]))
    rows = spark.createDataFrame([(i, t, "r", 1) for i, t in docs], SCHEMA).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_links(spark, rows).collect()}
    assert found == expected(docs)


def test_groups_and_no_documents(spark):
    rows = spark.createDataFrame([(1, "Tokens align.", "r", 1), (2, None, "r", 2)], SCHEMA)
    found = {r.row.doc_id: r.found.groups for r in aligned_tokens(spark, rows).collect()}
    assert found[2] == []
    ids = [i for group in found[1] for i in group.a]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids == tokenizer.encode(" Tokens align.", add_special_tokens=False).ids
    assert token_links(spark, rows.limit(0)).count() == 0


def test_part_of_a_column():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        align = Aligner(a.read(), b.read())
    texts = pa.array(ODD * 3)
    for first in range(0, 40, 3):
        part = texts.slice(first, 9)
        own, alone = align(part), align(pa.array(part.to_pylist()))
        assert own.a.tolist() == alone.a.tolist() and own.b_ends.tolist() == alone.b_ends.tolist()


@pytest.mark.parametrize("seed", range(20))
def test_shared_ends(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.unique(np.append(rng.integers(1, 400, rng.integers(0, 300)), 400)) for _ in range(2))
    assert a[shared_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_memory_of_a_part_stays_small():
    # Made up: words of random letters, which have many tokens and pairs.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3_000)]
    texts = pa.array([" ".join(rng.choices(words, k=2_000)) for _ in range(300)], pa.string())
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as source, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        align = Aligner(source.read(), model.read())
    _part(align, 0, pa.array(range(10)), texts.slice(0, 10))
    tracemalloc.start()
    row = _part(align, 7, pa.array(range(300)), texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row.num_rows == 1 and len(row.column("docs")[0]) == 300
    assert most < 40 * texts.nbytes, f"{most >> 20} MB for {texts.nbytes >> 20} MB of text"
