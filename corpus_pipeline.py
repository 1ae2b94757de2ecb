"""From raw documents to token ids: a chain of stages, each written to Parquet and read by the next.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")        # the folder holds documents, labels and benchmark

Each stage takes the documents that its predecessor kept (doc_id, text, lang, source, n_chars) and returns
those that it keeps, with the same columns. The last one returns the documents with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthwise.llm import byte_pairs, contamination, exact_copies, near_copies, toxicity
from depthwise.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely toxic, by their nearest labelled examples."""
    return toxicity.drop_toxic(spark, docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_copies.drop_copies(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose word sequences largely agree."""
    return near_copies.drop_near_copies(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents a twentieth or more of which is text of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are left, with the token ids of their whole texts in place of text and any column `ids`."""
    keep = [c for c in docs.columns if c.lower() not in ("text", "ids")]
    return byte_pairs.encode(spark, docs, keep=keep).select("row.*", "found.ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark contamination", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`. Each stage's rows are kept in the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
