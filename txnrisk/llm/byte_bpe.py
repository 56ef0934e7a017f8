"""Byte-level BPE: texts to token ids and back, with a two-tier lookup.

A split pattern cuts a text into pieces that are encoded one by one. Most pieces
are whole entries of the vocabulary: a minimal perfect hash over its entries finds
these for all pieces of a slice at once, and their bytes are compared. The few others
are merged by rank: a heap over linked bytes gives the best pair in turn.

Letters and digits are those of the installed ``regex`` module. Characters that
Unicode added after version 16 may split otherwise than in libraries of that version.
"""

from __future__ import annotations

import heapq
import os
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.arrays import BYTE_CODES, RangeHashes, concat_ranges, mix64, text_slices
from txnrisk.sources.tables import read_table

#: Splits text into contractions, words, numbers, runs of other signs, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
#: Keys in a bucket of the perfect hash, on average.
BUCKET_KEYS = 2
#: Merged pieces that a task remembers.
REMEMBERED = 200_000
#: Ids that are decoded at once, if no row has more.
DECODED = 1 << 18


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Entries and ranks of a rank file: base64 text and a number per line."""
    with open(path, "rb") as lines:
        return {b64decode(entry): int(rank) for entry, rank in (line.split() for line in lines if line.strip())}


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and where each part starts and the last ends."""
    return np.frombuffer(b"".join(parts), np.uint8), np.r_[0, np.cumsum([len(p) for p in parts], dtype=np.int64)]


def piece_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return RangeHashes(BYTE_CODES[data]).of(offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class PerfectHash:
    """One slot per key, without gaps: a bucket's shift sends each of its keys to a free slot."""

    shifts: np.ndarray  # below 0: the bucket's only key has the slot ~shift
    size: int

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        size = len(keys)
        buckets = max(1, size // BUCKET_KEYS)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=buckets)
        begins = np.cumsum(counts) - counts
        shifts, free = np.zeros(buckets, np.int64), np.ones(size, bool)
        for b in np.argsort(-counts, kind="stable"):
            if counts[b] < 2:
                break
            own = keys[order[begins[b] : begins[b] + counts[b]]]
            first = 0
            while True:
                tried = np.arange(first, first + 64)
                slots = cls.slots(own[None, :], tried[:, None], size)
                apart = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (apart[:, 1:] != apart[:, :-1]).all(axis=1)
                if fits.any():
                    at = int(fits.argmax())
                    shifts[b] = tried[at]
                    free[slots[at]] = False
                    break
                first += 64
                if first > 1 << 24:
                    raise ValueError("two entries of the vocabulary have the same hash")
        single = np.flatnonzero(counts == 1)
        shifts[single] = ~np.flatnonzero(free)[: len(single)]
        return cls(shifts, size)

    @staticmethod
    def slots(keys: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
        return (mix64(keys ^ (shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        shifts = self.shifts[(keys % np.uint64(len(self.shifts))).astype(np.int64)]
        return np.where(shifts < 0, ~shifts, self.slots(keys, np.maximum(shifts, 0), self.size))


class Vocabulary:
    """Entries of a rank file: whole pieces by perfect hash, others by merging, ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, split
        entries = sorted(ranks, key=ranks.__getitem__)
        ids = np.array([ranks[e] for e in entries], np.int64)
        self.data, self.offsets = joined(entries)
        self.entry_of = np.full(int(ids.max()) + 1, -1)
        self.entry_of[ids] = np.arange(len(ids))
        keys = piece_hashes(self.data, self.offsets)
        self.hash = PerfectHash.over(keys)
        self.slot_entry = np.zeros(len(ids), np.int64)
        self.slot_entry[self.hash.find(keys)] = np.arange(len(ids))
        self.ids, self.merged, self.earlier = ids, {}, {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])

    def __reduce__(self):
        return rebuilt, (self.__dict__ | {"merged": {}, "earlier": {}},)

    def whole(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Id of each piece that is an entry, else -1."""
        entry = self.slot_entry[self.hash.find(keys)]
        sizes = ends - starts
        same = sizes == self.offsets[entry + 1] - self.offsets[entry]
        at = np.flatnonzero(same)
        equal = data[concat_ranges(starts[at], sizes[at])] == self.data[concat_ranges(self.offsets[entry[at]], sizes[at])]
        same[np.repeat(at, sizes[at])[~equal]] = False
        return np.where(same, self.ids[entry], -1)

    def merge(self, piece: bytes, ids: list[int], pairs: list[int]) -> list[int]:
        """Ids of a piece that is no entry: join the pair of lowest rank, the first of equals, until none is left.

        ``ids`` has each byte's id and ``pairs`` the rank of each byte with the next (-1 if it is no entry).
        """
        rank, n = self.ranks.get, len(piece)
        ends, before = list(range(1, n + 2)), list(range(-1, n))  # of the part that starts here
        heap = [r * n + at for at, r in enumerate(pairs) if r >= 0]
        heapq.heapify(heap)
        while heap:
            r, at = divmod(heapq.heappop(heap), n)
            if pairs[at] != r:
                continue  # one of the parts has changed since
            middle = ends[at]
            end = ends[middle]
            ids[at], ends[at], before[end], pairs[middle], pairs[at] = r, end, at, -1, -1
            if end < n and (r := rank(piece[at : ends[end]], -1)) >= 0:
                pairs[at] = r
                heapq.heappush(heap, r * n + at)
            at = before[at]
            if at >= 0:
                pairs[at] = r = rank(piece[at:end], -1)
                if r >= 0:
                    heapq.heappush(heap, r * n + at)
        parts, at = [], 0
        while at < n:
            parts.append(ids[at])
            at = ends[at]
        return parts

    def merge_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[list[int]]:
        """The ids of several pieces that are no entries."""
        sizes = ends - starts
        data = data[concat_ranges(starts, sizes)]
        raw, ids = data.tobytes(), self.byte_ids[data].tolist()
        pairs = np.r_[self.byte_pairs[data[:-1].astype(np.int64) * 256 + data[1:]], -1]
        ends = np.cumsum(sizes)
        pairs[ends - 1] = -1  # no pair crosses pieces
        pairs = pairs.tolist()
        for start, end in zip((ends - sizes).tolist(), ends.tolist()):
            piece = raw[start:end]
            found = self.merged.get(piece)
            if found is None:
                found = self.earlier.get(piece) or self.merge(piece, ids[start:end], pairs[start:end])
                if len(self.merged) >= REMEMBERED // 2:  # what was not asked for since the last time is forgotten
                    self.earlier, self.merged = self.merged, {}
                self.merged[piece] = found
            yield found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and where each text's ids start."""
        split, raw = regex.compile(self.split), data.tobytes()
        pieces, counts = [], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            found = split.findall(raw[start:end].decode())
            pieces += found
            counts.append(len(found))
        rows = np.r_[0, np.cumsum(counts, dtype=np.int64)]
        if not pieces:
            return np.zeros(0, np.int64), rows
        at = np.frombuffer(pa.array(pieces, pa.large_string()).buffers()[1], np.int64)[: len(pieces) + 1]
        keys, first, which = np.unique(piece_hashes(data, at), return_index=True, return_inverse=True)
        ids = self.whole(keys, data, at[first], at[first + 1])
        misses = np.flatnonzero(ids < 0)
        merged = list(self.merge_all(data, at[first[misses]], at[first[misses] + 1])) if len(misses) else []
        sizes, places = np.ones(len(ids), np.int64), np.arange(len(ids))
        sizes[misses] = [len(x) for x in merged]
        places[misses] = len(ids) + np.cumsum(sizes[misses]) - sizes[misses]
        flat = np.r_[ids, np.fromiter(chain.from_iterable(merged), np.int64)]
        lengths = sizes[which]
        return flat[concat_ranges(places[which], lengths)], np.r_[0, np.cumsum(lengths)][rows]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids, and where each id's bytes start (the last number is the end)."""
        entry = self.entry_of[ids]
        if len(entry) and entry.min() < 0:
            raise ValueError("an id is not in the vocabulary")
        sizes = self.offsets[entry + 1] - self.offsets[entry]
        return self.data[concat_ranges(self.offsets[entry], sizes)], np.r_[0, np.cumsum(sizes)]


def rebuilt(state: dict) -> Vocabulary:
    own = Vocabulary.__new__(Vocabulary)
    own.__dict__.update(state)
    return own


def schema_with(df: DataFrame, added: dict[str, str]) -> str:
    kept = {f.name: f.dataType.simpleString() for f in df.schema if f.name not in added}
    return ", ".join(f"`{name}` {kind}" for name, kind in (kept | added).items())


def as_bytes(vocabulary: Vocabulary, ids: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The bytes of each row's ids; row k has the ids from ``rows[k]`` on."""
    data, at = vocabulary.decode(ids)
    return pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer(at[rows].astype(np.int32)), pa.py_buffer(data)])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids", bytes_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text; null and empty texts have none.

    With ``bytes_col`` the ids are decoded again into that column, as a check of the
    round trip. Columns that already have these names are replaced. Rows are handled
    one by one, so repeated rows and ids do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = {ids_col: "array<int>"} | ({bytes_col: "binary"} if bytes_col else {})
    kept = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("_text")):
                ids, rows = shared.value.encode(data, offsets)
                columns = [pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(ids.astype(np.int32)))]
                if bytes_col:
                    columns.append(as_bytes(shared.value, ids, rows))
                own = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in kept), *columns], names=[*kept, *added])

    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(run, schema_with(docs, added))


def decode_tokens(tokens: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each list of ids stands for; null lists give no bytes.

    A column named ``bytes_col`` is replaced. An id outside the vocabulary stops the job.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in tokens.columns if c != bytes_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("_ids").value_lengths().fill_null(0).to_numpy())
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + DECODED, "right")))
                own = batch.slice(row, end - row)
                lists = own.column("_ids")
                rows = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
                decoded = as_bytes(shared.value, lists.flatten().to_numpy(zero_copy_only=False), rows)
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in kept), decoded], names=[*kept, bytes_col])
                row = end

    return tokens.select(*kept, F.col(ids_col).alias("_ids")).mapInArrow(run, schema_with(tokens, {bytes_col: "binary"}))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    vocabulary = Vocabulary(read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MULTILINGUAL)))
    tokens = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary, bytes_col="decoded")
    digits = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(digits.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
