"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words of the labelled examples. Words that
are much more frequent in toxic examples than chance would have it weigh more, and so that compounds of an
insult count as well, beginnings of words that mark toxic examples in the same way are terms too.

The examples' vectors lie in an inverted index: for each term its examples and weights. The most frequent
terms, whose lists are long, are kept as rows of a matrix instead, and a batch of texts is multiplied with it.
Every example's similarity is computed in full, so the neighbours are exact.

The neighbours vote by the square of their similarity, so that a copy outweighs texts that are only alike. A
monotone curve, fitted to the votes that each example gets from the others, turns votes into probabilities;
the neighbours themselves are returned as evidence.

Texts without a word of the examples are like no example; they get the share of toxic ones among the
examples that have no words either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import bound_batches
from .columns import from_texts
from .samples import bounded_sample, fold
from .words import ALPHANUMERIC, Words, equal_runs, mix, slices, text_buffers

#: Labelled examples to learn from, and neighbours that vote.
EXAMPLES = 20_000
NEIGHBOURS = 15
#: How much more terms weigh that mark toxic examples.
MARKING = 2.0
#: Bytes of a word that its beginnings have.
BEGINNINGS = (4, 5, 6, 8)
#: Terms in the matrix of the index, and texts that are multiplied with it at a time.
FREQUENT = 512
BATCH = 64
#: Bytes of text whose terms are looked up at a time, as they take much more memory than the text.
LOOKED_UP = 1 << 18
#: The best of each block of examples bound the similarity that a neighbour has at least.
BLOCK = 128
EVIDENCE = "array<struct<doc_id:long,similarity:float,toxic:int>>"


def _terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For parts of the texts: number of the part's first text, and text and hash of every term in it.

    Hashes of words are even, those of beginnings are odd.
    """
    for a, b in slices(offsets, LOOKED_UP):
        words = Words(data, offsets[a : b + 1], ALPHANUMERIC)
        text = np.repeat(np.arange(b - a), np.diff(words.first))
        length = words.ends - words.starts
        hashes, texts = [words.hash(words.starts, words.ends) & ~np.uint64(1)], [text]
        for n in BEGINNINGS:
            longer = length >= n
            start = words.starts[longer]
            hashes.append(mix(words.hash(start, start + n) + np.uint64(n)) | np.uint64(1))
            texts.append(text[longer])
        yield a, np.concatenate(texts), np.concatenate(hashes)


def _counted(text: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, count = np.unique(text * np.int64(terms) + term, return_counts=True)
    return pairs // terms, pairs % terms, count


def _prefix(hashes: np.ndarray) -> np.ndarray:
    """17 bits of each hash, the last of which tells words from beginnings."""
    return (hashes >> np.uint64(48) << np.uint64(1)) | (hashes & np.uint64(1))


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the terms in ascending order, and the factors that their counts are weighted with."""

    terms: np.ndarray
    factors: np.ndarray

    def counts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For parts of the texts: number of the first text, and text, term and count of what occurs in them."""
        likely = np.zeros(1 << 17, dtype=bool)
        likely[_prefix(self.terms)] = True
        for first, text, hashes in _terms(*text_buffers(texts)):
            some = np.flatnonzero(likely[_prefix(hashes)])
            place = np.minimum(np.searchsorted(self.terms, hashes[some]), max(0, len(self.terms) - 1))
            same = self.terms[place] == hashes[some] if len(self.terms) else np.zeros(0, bool)
            yield first, *_counted(text[some][same], place[same], max(1, len(self.terms)))

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For parts of the texts: number of the first text, and text, term and weight of unit vectors."""
        for first, text, term, count in self.counts(texts):
            weight = (1 + np.log(count)) * self.factors[term]
            norm = np.sqrt(np.bincount(text, weight**2))
            yield first, text, term, (weight / norm[text]).astype(np.float32)


class Neighbours:
    """Inverted index of unit vectors, with a matrix for the most frequent terms."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, examples: int, terms: int):
        self._places = -(-examples // BLOCK) * BLOCK
        frequent = np.argsort(-np.bincount(term, minlength=terms), kind="stable")[:FREQUENT]
        self._row = np.full(terms, -1, np.int32)
        self._row[frequent] = np.arange(len(frequent))
        self._matrix = np.zeros((len(frequent), self._places), np.float32)
        row = self._row[term]
        often = row >= 0
        self._matrix[row[often], example[often]] = weight[often]
        # Terms of the matrix need no lists, which would be the longest ones.
        rare = np.flatnonzero(~often)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self._example, self._weight = example[rare].astype(np.int32), weight[rare].astype(np.float32)
        self._begin = np.searchsorted(term[rare], np.arange(terms + 1))

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the k highest cosines above 0, and the cosines; of equal ones the first examples."""
        return next(self.nearest_of_each([(term, weight)], k, [without]))

    def nearest_of_each(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int,
                        without: Sequence[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What `nearest` finds, for each of several vectors."""
        for start in range(0, len(vectors), BATCH):
            batch = vectors[start : start + BATCH]
            dense = np.zeros((len(batch), len(self._matrix)), np.float32)
            for i, (term, weight) in enumerate(batch):
                row = self._row[term]
                dense[i, row[row >= 0]] = weight[row >= 0]
            for i, cosines in enumerate(dense @ self._matrix):
                term, weight = batch[i]
                rare = self._row[term] < 0
                begin, counts = self._begin[term[rare]], self._begin[term[rare] + 1] - self._begin[term[rare]]
                at = np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
                cosines += np.bincount(self._example[at], self._weight[at] * np.repeat(weight[rare], counts),
                                       self._places)
                if without is not None and without[start + i] >= 0:
                    cosines[without[start + i]] = 0
                # k blocks have an example of at least this similarity, so no neighbour has less.
                best = np.sort(cosines.reshape(-1, BLOCK).max(axis=1))[::-1]
                found = np.flatnonzero((cosines > 0) & (cosines >= (best[k - 1] if len(best) >= k else 0)))
                found = found[np.lexsort((found, -cosines[found]))[:k]]
                yield found, cosines[found]


def _monotone(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve that fits labels best, as points: equal or falling neighbours share their mean."""
    steps: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), toxic.tolist(), strict=True)):
        steps.append([label, 1, vote, vote])
        while len(steps) > 1 and (steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]
                                  or steps[-2][3] == steps[-1][2]):
            total, n, _, last = steps.pop()
            steps[-1] = [steps[-1][0] + total, steps[-1][1] + n, steps[-1][2], last]
    points = [(vote, total / n) for total, n, low, high in steps for vote in dict.fromkeys((low, high))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    index: Neighbours
    ids: np.ndarray
    toxic: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]
    #: Score of texts without any term of the vocabulary.
    plain: float

    def vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        return float(cosines**2 @ self.toxic[examples] / (cosines**2).sum()) if len(examples) else 0.0

    def score(self, vote: float) -> float:
        return float(np.interp(vote, *self.curve)) if len(self.curve[0]) else self.plain


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other examples each term occurs, added up within the task."""
    for batch in batches:
        labels = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, text, hashes in _terms(*text_buffers(batch.column("text"))):
            terms, place = np.unique(hashes, return_inverse=True)
            text, place, _ = _counted(text, place, max(1, len(terms)))
            label = labels[first + text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.view(np.int64)), pa.array(np.bincount(place, label == 1, len(terms)).astype(np.int64)),
                 pa.array(np.bincount(place, label == 0, len(terms)).astype(np.int64))], ["term", "toxic", "other"])


def _occurrences(terms: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each vocabulary term occurs; term -1 counts the texts."""
    known = Vocabulary(terms.value, np.ones(0))
    totals, texts = np.zeros(len(terms.value), np.int64), 0
    for batch in batches:
        texts += len(batch)
        for _, _, term, _ in known.counts(batch.column("text")):
            totals += np.bincount(term, minlength=len(totals))
    some = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, some)), pa.array(np.append(texts, totals[some]))],
                                     ["term", "n"])


def _packed_vectors(vocabulary: Broadcast, texts: pa.Array):
    """Terms and weights of each text as bytes, which take a fraction of the memory of lists on the driver."""
    terms, weights = [b""] * len(texts), [b""] * len(texts)
    for first, text, term, weight in vocabulary.value.vectors(texts):
        for a, b in zip(*equal_runs(text), strict=True):
            terms[first + text[a]], weights[first + text[a]] = term[a:b].astype(np.int32).tobytes(), weight[a:b].tobytes()
    return pa.array(terms, pa.binary()), pa.array(weights, pa.binary())


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from labels (doc_id, toxic 0 or 1) of the documents (doc_id, text), at most `examples` of them.

    The sample of labels is broadcast, so documents are read in place. How often terms occur is counted over
    all documents. Labels that are null, or contradict another one of the same document, are left out.
    """
    bound_batches(spark)
    clear = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most").drop("_most"))
    sample = F.broadcast(bounded_sample(clear, examples))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.join(sample, "doc_id")
    counts = (known.select("text", "toxic").mapInArrow(_frequent, "term long, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    share = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    t, o = float(share.get(1, 0)), float(share.get(0, 0))
    both, usual = F.col("toxic") + F.col("other"), t / max(1.0, t + o)
    # How much likelier the counts are with a share of toxic examples of the term's own than with the usual one.
    ratio = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (both * max(share, 1e-9)))).otherwise(0.0)
                    for c, share in (("toxic", usual), ("other", 1 - usual)))
    marking = (both >= 3) & (F.col("toxic") > both * usual)
    tried = Observation()
    found = (counts.observe(tried, F.count(F.lit(1)).alias("terms"))
             .select("term", F.when(marking, ratio).otherwise(0.0).alias("ratio"))
             .where((F.col("term").bitwiseAND(F.lit(1)) == 0) | (F.col("ratio") > 0)).toArrow())
    hashes, ratios = found["term"].to_numpy().view(np.uint64), found["ratio"].to_numpy()
    # The more terms are tried, the higher the ratios that come about by chance.
    marks = ratios > 2 * math.log(max(2, tried.get["terms"]))
    use = np.flatnonzero(marks | (hashes & np.uint64(1) == 0))
    use = use[np.argsort(hashes[use])]
    hashes, marks = hashes[use], marks[use]
    shared = spark.sparkContext.broadcast(hashes)
    found = (texts.select("text").mapInArrow(partial(_occurrences, shared), "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    shared.destroy()
    n = np.zeros(len(hashes) + 1)
    n[found["term"].to_numpy()] = found["n"].to_numpy()
    vocabulary = Vocabulary(hashes, np.log(1 + (n[-1] + 1) / (n[:-1] + 1)) * np.where(marks, MARKING, 1.0))
    known_words = spark.sparkContext.broadcast(vocabulary)
    rows = from_texts(known, ["doc_id", "toxic"], "terms binary, weights binary",
                      lambda: partial(_packed_vectors, known_words)).select("row.*", "found.*").toArrow() \
        .sort_by([("doc_id", "ascending"), ("terms", "ascending")])
    known_words.destroy()
    parts = _unpacked(rows)
    # The driver holds the vectors once, and gives back what Arrow keeps for later.
    del rows, found
    pa.default_memory_pool().release_unused()
    return _fitted(vocabulary, *parts)


def _bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column one after the other, without a copy, and the length of each."""
    values = column.combine_chunks().cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids and labels of examples (doc_id, toxic, terms, weights), all their terms and weights, and how many each has."""
    term, sizes = _bytes_of(rows["terms"])
    return (rows["doc_id"].to_numpy().astype(np.int64), rows["toxic"].to_numpy().astype(np.float32),
            term.view(np.int32), _bytes_of(rows["weights"])[0].view(np.float32), sizes // 4)


def _fitted(vocabulary: Vocabulary, ids: np.ndarray, toxic: np.ndarray, term: np.ndarray, weight: np.ndarray,
            sizes: np.ndarray) -> ToxicityModel:
    """The model of examples whose vectors lie one after the other."""
    plain = float(toxic[sizes == 0].mean()) if (sizes == 0).any() else float(toxic.mean()) if len(toxic) else 0.0
    example = np.repeat(np.arange(len(toxic), dtype=np.int32), sizes)
    index = Neighbours(example, term, weight, len(toxic), max(1, len(vocabulary.terms)))
    model = ToxicityModel(vocabulary, index, ids, toxic, (np.zeros(0), np.zeros(0)), plain)
    ends, some = np.cumsum(sizes), np.flatnonzero(sizes)
    vectors = [(term[ends[i] - sizes[i] : ends[i]], weight[ends[i] - sizes[i] : ends[i]]) for i in some]
    votes, own = [], []
    for i, near in zip(some, index.nearest_of_each(vectors, NEIGHBOURS, some), strict=True):
        if len(near[0]):
            votes.append(model.vote(*near))
            own.append(toxic[i])
    curve = _monotone(np.array(votes), np.array(own))
    return ToxicityModel(vocabulary, index, ids, toxic, curve, plain)


def _scorer(shared: Broadcast):
    model: ToxicityModel = shared.value

    def score(texts: pa.Array):
        scores, evidence = np.full(len(texts), model.plain), [[]] * len(texts)
        for first, text, term, weight in model.vocabulary.vectors(texts):
            runs = list(zip(*equal_runs(text), strict=True))
            found = model.index.nearest_of_each([(term[a:b], weight[a:b]) for a, b in runs], NEIGHBOURS)
            for (a, _), (near, cosines) in zip(runs, found, strict=True):
                if len(near):
                    scores[first + text[a]] = model.score(model.vote(near, cosines))
                    evidence[first + text[a]] = [
                        {"doc_id": int(model.ids[i]), "similarity": float(c), "toxic": int(model.toxic[i])}
                        for i, c in zip(near[:3], cosines[:3], strict=True)]
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float32()), ("toxic", pa.int32())]))
        return pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32)), pa.array(evidence, kind)

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Columns `row` (the columns `keep` of `docs`, all if None) and `found`: score, predicted and evidence.

    Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    pa.default_memory_pool().release_unused()
    return from_texts(docs, keep, f"score double, predicted int, evidence {EVIDENCE}", partial(_scorer, shared))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that don't score as toxic, with all their columns; learnt from all labels given."""
    return score_toxicity(docs, learn(spark, docs, labels)).where("found.predicted = 0").select("row.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of the `documents`, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = fold(5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    rows = docs.withColumn("held_out", held_out)
    return score_toxicity(rows, learn(spark, docs, labels), ["doc_id", "held_out"]).select("row.*", "found.*")
