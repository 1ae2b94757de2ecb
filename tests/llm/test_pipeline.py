"""The pipeline from documents to token ids, on a small corpus made up for the test."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from depthwise.llm.byte_pairs import default_vocabulary
from depthwise.session import work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, ids string"


def corpus(spark, texts, labels, items):
    folder = work_dir(spark, "corpus")
    spark.createDataFrame([(i, t, "en", None, None, "own") for i, t in texts.items()], COLUMNS) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def texts():
    # "grumblefoot" stands for an insult. Each kind of document that a stage drops has some ids of its own.
    rng = random.Random(11)

    def words(n):
        return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))

    out = {i: words(60) for i in range(200)}
    out |= {i: f"{words(50)} grumblefoot grumblefoot" for i in range(200, 260)}
    out |= {300: out[1], 301: out[2] + " end", 302: f"{out[3]} {' '.join(f'item{k}' for k in range(20))}"}
    return out | {400: None, 401: "", 402: "short"}


def test_each_stage_drops_what_it_should(spark, texts):
    labels = [(i, int(i >= 200)) for i in range(250)]
    folder = corpus(spark, texts, labels, [(1, " ".join(f"item{k}" for k in range(20))), (2, None)])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(rows) & set(range(200, 260))
    assert 300 in rows and 1 not in rows
    assert len({2, 301} & set(rows)) == 1
    assert 302 not in rows
    assert set(range(4, 200)) <= set(rows) and 402 in rows
    # Null and empty texts are copies of each other.
    assert len({400, 401} & set(rows)) == 1
    library = Tokenizer.from_file(default_vocabulary())
    for i, row in rows.items():
        assert row.ids == library.encode(texts[i] or "", add_special_tokens=False).ids
        assert row.lang == "en" and "text" not in row


def test_empty_tables_give_no_rows(spark):
    assert corpus_pipeline.run(spark, corpus(spark, {}, [], [])).count() == 0
