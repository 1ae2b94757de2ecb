"""Exact byte-pair encoding by dynamic programming over the prefixes of a piece, and decoding.

The ids of a text's prefixes are linked: for every prefix, the last id of its encoding is unique, and what
stands before that id is the encoding of the shorter prefix. So it is enough to store the last id of each
prefix and to follow them back from the end. The last id is one of the tokens that end there, which an
automaton over all tokens lists from the longest to the shortest; it's the one that may follow the last id
of the prefix before it. Two tokens may stand side by side if no merge across their border would have come
before the merges that made them.

All pieces of a batch advance together, one byte at a time, as arrays.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from .columns import from_texts
from .pieces import PieceEncoder

NEVER = np.iinfo(np.int32).max
#: Bytes that a byte-level vocabulary writes as themselves; the others follow from U+0100 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _byte_of() -> dict[str, int]:
    hidden = [b for b in range(256) if b not in set(VISIBLE)]
    return {chr(b): b for b in VISIBLE} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary with its merges, read from the JSON file of the tokenizers library."""

    def __init__(self, source: str):
        file = json.loads(source)
        model, byte_of = file["model"], _byte_of()
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        names = {i: name for name, i in model["vocab"].items() if name not in self.special}
        size = 1 + max(*names, *self.special.values())
        self.tokens = [b""] * size
        for i, name in names.items():
            self.tokens[i] = bytes(byte_of[c] for c in name)
        for name, i in self.special.items():
            self.tokens[i] = name.encode()
        self.length = np.array([len(t) for t in self.tokens])
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.first = np.cumsum(self.length) - self.length
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([model["vocab"][a] for a, _ in pairs], dtype=np.int64)
        right = np.array([model["vocab"][b] for _, b in pairs], dtype=np.int64)
        made = np.array([model["vocab"][a + b] for a, b in pairs], dtype=np.int64)
        keys = left * size + right
        order = np.argsort(keys, kind="stable")
        self._size, self._pairs, self._ranks = size, keys[order], order.astype(np.int32)
        # A token's own merge is the first that makes it.
        self._rank, self._left, self._right = np.full(size, -1, np.int32), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for source_, target in ((np.arange(len(made)), self._rank), (left, self._left), (right, self._right)):
            target[made[::-1]] = source_[::-1]
        merged = self._rank >= 0
        sound = ~merged & (self.length == 1)
        own = np.flatnonzero(merged)
        apart = self._may_meet(self._left[own], self._right[own], self._rank[own])
        for k in np.argsort(self._rank[own], kind="stable"):
            i = own[k]
            sound[i] = apart[k] and sound[self._left[i]] and sound[self._right[i]]
        self._build_automaton([i for i in names if sound[i]])

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self._size + b
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._ranks[at], NEVER)

    def _may_meet(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether a and b are the encoding of their joined bytes.

        Going back in time from the two tokens, the later of their merges is undone, over and over. While
        two parts touched, they would have merged if their rank came before that of the merge that ended it.
        Of equal ranks the left one comes first. With `limit`, only merges before that rank count.
        """
        ok = np.ones(len(a), dtype=bool)
        left = np.arange(len(a))
        limit = np.full(len(a), NEVER, np.int64) if limit is None else limit.astype(np.int64)
        while len(left):
            crossed = self._merge_rank(a, b) < limit
            ok[left[crossed]] = False
            rank_a, rank_b = self._rank[a], self._rank[b]
            on = ~crossed & ((rank_a >= 0) | (rank_b >= 0))
            left, a, b, limit, rank_a, rank_b = left[on], a[on], b[on], limit[on], rank_a[on], rank_b[on]
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self._right[a], a), np.where(undo_a, b, self._left[b])
        return ok

    def _build_automaton(self, ids: list[int]) -> None:
        """Tokens as a trie with suffix links: states, the longest token that ends in each, and the next shorter."""
        children: list[dict[int, int]] = [{}]
        token = [-1]
        for i in ids:
            node = 0
            for byte in self.tokens[i]:
                following = children[node].get(byte)
                if following is None:
                    following = children[node][byte] = len(children)
                    children.append({})
                    token.append(-1)
                node = following
            token[node] = i
        edges = sorted((node << 8 | byte, child) for node, below in enumerate(children) for byte, child in below.items())
        self._edges, self._targets = (np.array(column, np.int64) for column in zip(*edges, strict=True))
        self._link = np.zeros(len(children), np.int64)
        longest, shorter = [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            parents = [node for node in level for _ in children[node]]
            below = [child for node in level for child in children[node].values()]
            if level != [0] and below:
                read = np.array([byte for node in level for byte in children[node]], np.int64)
                self._link[below] = self._advance(self._link[parents], read)
            for node in below:
                link = int(self._link[node])
                longest[node] = node if token[node] >= 0 else longest[link]
                shorter[node] = longest[link]
            level = below
        self._token, self._longest, self._shorter = np.array(token), np.array(longest), np.array(shorter)

    def _advance(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """States after one more byte: the longest suffix, with that byte, that begins a token."""
        out, open_ = np.zeros(len(state), np.int64), np.arange(len(state))
        while len(open_):
            keys = state << 8 | byte
            at = np.minimum(np.searchsorted(self._edges, keys), len(self._edges) - 1)
            found = self._edges[at] == keys
            out[open_[found]] = self._targets[at[found]]
            on = ~found & (state > 0)
            open_, state, byte = open_[on], self._link[state[on]], byte[on]
        return out

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces data[start:end] one after the other, and how many each has."""
        order = np.argsort(starts - ends, kind="stable")
        length = (ends - starts)[order]
        begin = np.cumsum(length) - length
        last, count = np.zeros(length.sum(), np.int64), np.zeros(length.sum(), np.int64)
        source, state = starts[order], np.zeros(len(order), np.int64)
        active = len(order)
        for i in range(int(length[0]) if len(length) else 0):
            while length[active - 1] <= i:
                active = int(np.searchsorted(-length, -i, side="left"))
            state = self._advance(state[:active], data[source[:active] + i].astype(np.int64))
            node, open_ = self._longest[state], np.arange(active)
            while len(open_):
                token = self._token[node]
                at = begin[open_] + i
                before = at - self.length[token]
                whole = self.length[token] == i + 1
                ok = whole.copy()
                rest = np.flatnonzero(~whole)
                ok[rest] = self._may_meet(last[before[rest]], token[rest])
                last[at[ok]] = token[ok]
                count[at[ok]] = np.where(whole[ok], 0, count[before[ok]]) + 1
                open_, node = open_[~ok], self._shorter[node[~ok]]
        counts = np.zeros(len(order), np.int64)
        counts[order] = count[begin + length - 1]
        ids = np.zeros(counts.sum(), np.int64)
        at, left = begin + length - 1, np.arange(len(order))
        to = (np.cumsum(counts) - 1)[order]
        while len(left):
            token = last[at]
            ids[to] = token
            at, to = at - self.length[token], to - 1
            on = at >= begin[left]
            at, to, left = at[on], to[on], left[on]
        return ids, counts

    def encoder(self) -> PieceEncoder:
        return PieceEncoder(self.encode_pieces, self.special)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts one after the other, and the n + 1 offsets of each text."""
        length = self.length[ids]
        before = np.append(0, np.cumsum(length))
        out = self.bytes[np.arange(before[-1]) + np.repeat(self.first[ids] - before[:-1], length)]
        return out, before[offsets]


def read_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file's text for all tasks; a vocabulary is a few megabytes, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_vocabularies: dict[int, BytePairs] = {}


def vocabulary(source: Broadcast) -> BytePairs:
    """The vocabulary of a broadcast file, built once in each Python worker."""
    key = hash(source.value)
    if key not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[key] = BytePairs(source.value)
    return _vocabularies[key]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(ids, pa.int32())).cast(
        pa.list_(pa.int32()))


def _ids(source: Broadcast):
    encode = vocabulary(source).encoder()
    return lambda texts: (_lists(*encode(texts)),)


def encode(spark: SparkSession, docs: DataFrame, path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Columns `row` (the columns `keep` of `docs`, all if None) and `found.ids`, the ids of the whole text.

    Null and empty texts have no ids. Special tokens that stand in a text get their own id; none are added.
    """
    return from_texts(docs, keep, "ids array<int>", partial(_ids, read_vocabulary(spark, path or default_vocabulary())))


def decode(ids: pa.Array, pairs: BytePairs) -> pa.Array:
    """Texts of lists of ids; bytes that aren't UTF-8 become the replacement character."""
    ids = ids.fill_null([]) if ids.null_count else ids
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    offsets = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
    data, ends = pairs.decode(flat, offsets)
    raw = data.tobytes()
    return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def _digests(source: Broadcast):
    pairs = vocabulary(source)
    encode = pairs.encoder()

    def digests(texts: pa.Array):
        ids, offsets = encode(texts)
        raw = ids.astype("<u4").tobytes()
        decoded = decode(_lists(ids, offsets), pairs)
        return (pa.array(np.diff(offsets), pa.int64()),
                pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest()
                          for a, b in zip(offsets[:-1], offsets[1:], strict=True)]),
                pa.array([hashlib.sha256(t.as_py().encode()).hexdigest() for t in decoded]))

    return digests


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all `documents`, decode the ids, and give the digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    source = read_vocabulary(spark, default_vocabulary())
    return from_texts(docs, ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string",
                      partial(_digests, source)).select("row.doc_id", "found.*")
