"""Token ids of documents in ORC files, in ascending order of document id.

Each file holds one range of document ids, sorted, so that stripes and row groups cover short ranges of ids:
their minimum and maximum, and a Bloom filter on the id, let a reader skip almost everything when it looks
for a few documents. Ids are stored as integers, which ORC run-length encodes, with their number beside them,
so lengths can be read without the ids. Stripes are read in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .byte_pairs import _lists, default_vocabulary, read_vocabulary
from .columns import from_texts
from .pieces import PieceEncoder

SCHEMA = "doc_id long, n_tokens long, ids array<int>"
END_OF_TEXT = 0
ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(32 << 20),
}


def library_pieces(source: str, special_ids: bool = True) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Ids of pieces of texts as the tokenizers library gives them, and how many each piece has.

    Without `special_ids`, special tokens that stand in a text are plain text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special_ids

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        raw = data.tobytes()
        for first in range(0, len(starts), 10_000):
            pieces = [raw[a:b].decode("utf-8", "replace")
                      for a, b in zip(starts[first : first + 10_000].tolist(), ends[first : first + 10_000].tolist(),
                                      strict=True)]
            found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.int64))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces)))
        return np.concatenate(ids), np.concatenate(counts)

    return encode


def library_encoder(source: str) -> PieceEncoder:
    """Ids as the tokenizers library gives them; it encodes each distinct piece of the texts once."""
    from tokenizers import Tokenizer

    special = {token.content: i for i, token in Tokenizer.from_str(source).get_added_tokens_decoder().items()}
    return PieceEncoder(library_pieces(source), special)


@lru_cache(maxsize=1)
def kept_encoder(source: str) -> PieceEncoder:
    """The encoder of a vocabulary, set up once in each Python worker; later tasks know the pieces of earlier ones."""
    return library_encoder(source)


def _ended_ids(source: Broadcast):
    encode = kept_encoder(source.value)

    def ids_of(texts: pa.Array):
        ids, offsets = encode(texts)
        ids = np.insert(ids, offsets[1:], END_OF_TEXT)
        offsets = offsets + np.arange(len(offsets))
        return pa.array(np.diff(offsets), pa.int64()), _lists(ids, offsets)

    return ids_of


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Encode the whole texts of `docs` (doc_id, text), end each with id 0, and write them to the new folder `path`.

    Null texts count as empty. Rows with one doc_id stand next to each other in the same file. Texts are
    shuffled to their place before they are encoded, as they are smaller than their ids.
    """
    source = read_vocabulary(spark, vocabulary or default_vocabulary())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = from_texts(ordered, ["doc_id"], "n_tokens long, ids array<int>", partial(_ended_ids, source))
    encoded.select("row.doc_id", "found.*").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files: doc_id, n_tokens, ids."""
    return spark.read.schema(SCHEMA).orc(path)


def ids_of_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of some documents; stripes and row groups that can't hold them are skipped."""
    return read_token_files(spark, path).where(F.col("doc_id").isin(doc_ids))


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
        ends = 4 * np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_tokens"), batch.column("file"),
                                          pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "file", "ids_crc32"])


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Ids are counted within each file, and the files' totals are added up over the files, so no task sees
    more than one file's documents.
    """
    stored = read_token_files(spark, path).select("*", F.col("_metadata.file_path").alias("file"))
    rows = stored.mapInArrow(_checksums, "doc_id long, n_tokens long, file string, ids_crc32 long")
    # This reads the lengths only, not the ids.
    files = stored.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before_file"))
    within = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("before_file") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all `documents` to files and say where each document lies in the stream of ids."""
    path = work_dir(spark, "token-files")
    write_token_files(spark, spark.read.parquet(f"{folder}/documents.parquet"), path)
    return token_positions(spark, path)
