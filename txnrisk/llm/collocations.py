"""Collocations: phrases of two and three words that occur together more often than their parts suggest.

Every shard of half a million words is indexed once: its words are numbered, pieces of
text are separated, and two Burrows-Wheeler transforms are kept, one of the text and
one of the text backwards, sorted as deep as the phrases need. In them all places of
a phrase are one interval. What stands before an interval's places extends it to the
left, and the same step gives the interval of the longer phrase in the backward
index, where it is extended to the right. So a shard's phrases are counted without a
table of its word sequences, and the counts of all shards are summed.

A phrase is only as frequent as its parts: shards leave out pairs with a rare word, and
triples with a rare pair, by bits that rare ones may share with others. The bits only
save work; counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import LOWER, concat_ranges, mix64, text_slices, word_bounds, word_codes
from txnrisk.llm.tables import forget, saved
from txnrisk.sources.tables import read_table

#: Words in a shard, if no text has more.
SHARD_WORDS = 500_000
FILTER_BITS = 1 << 23
#: Signs that end a piece of text, and what else separates words.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~PIECE_ENDS
IN_WORD[[0x20, 0x09]] = False

BATCH_ROWS = 1 << 16
PAIR_KEY = "((shiftleft(a, 21) | shiftrightunsigned(a, 43)) ^ b) as key"
INDEX = "code long, group string, word string, n long, codes binary, before binary, after binary"


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two codes; ``PAIR_KEY`` is the same in SQL."""
    return (first << np.uint64(21) | first >> np.uint64(43)) ^ second


def in_batches(columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    yield from pa.table({name: x.view(np.int64) for name, x in columns.items()}).to_batches(max_chunksize=BATCH_ROWS)


def coded_text(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
    """For slices of the texts: each word's code, whether it begins a piece, and the slice's vocabulary."""
    groups = batch.column("group").dictionary_encode()
    names, which = groups.dictionary, groups.indices.to_numpy()
    raw = [np.frombuffer(name.encode() or b"\0", np.uint8) for name in names.to_pylist()]
    salts = np.array([word_codes(r, np.array([0]), np.array([len(r)]))[0] for r in raw], np.uint64)
    for first, _, data, offsets in text_slices(batch.column("text")):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets, IN_WORD)
        if not len(starts):
            continue
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        group = which[first + row]
        codes = mix64(pair_key(salts[group], word_codes(data, starts, ends)))
        piece = np.cumsum(PIECE_ENDS[data])[starts]
        begins = np.r_[True, (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])]
        known, at = np.unique(codes, return_index=True)
        sizes = ends[at] - starts[at]
        letters = pa.py_buffer(data[concat_ranges(starts[at], sizes)])
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int64)), letters)
        yield codes, begins, pa.table({"code": known.view(np.int64), "group": names.take(pa.array(group[at])).cast(pa.large_string()), "word": words})


def transform(text: np.ndarray, depth: int) -> np.ndarray:
    """The symbol before every place of ``text``, with the places sorted by their next ``depth`` symbols."""
    symbols, key = int(text.max()) + 1, text.astype(np.int64)
    for k in range(1, depth):
        key = key * symbols + np.r_[text[k:], np.zeros(k, text.dtype)]
    return text[np.argsort(key, kind="stable") - 1]


def index_shard(codes: np.ndarray, begins: np.ndarray, vocabulary: pa.Table) -> Iterator[pa.RecordBatch]:
    """A row per word with its count, and one row that holds the index."""
    known, at, numbers, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    text = np.zeros(len(codes) + int(begins.sum()) + 1, np.int32)  # 0 separates pieces
    text[np.arange(len(codes)) + np.cumsum(begins)] = numbers + 1
    of_word = np.unique(vocabulary.column("code").to_numpy().view(np.uint64), return_index=True)[1]
    words, n = vocabulary.take(pa.array(of_word)), len(known)
    yield from pa.table({
        "code": known.view(np.int64), "group": words.column("group").cast(pa.string()), "word": words.column("word").cast(pa.string()), "n": counts,
        "codes": pa.nulls(n, pa.binary()), "before": pa.nulls(n, pa.binary()), "after": pa.nulls(n, pa.binary()),
    }).to_batches(max_chunksize=BATCH_ROWS)
    parts = [known, transform(text, 1), transform(text[::-1], 2)]
    empty = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.int64())]
    yield pa.RecordBatch.from_arrays([*empty, *(pa.array([p.tobytes()], pa.binary()) for p in parts)], names=["code", "group", "word", "n", "codes", "before", "after"])


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def shard() -> Iterator[pa.RecordBatch]:
        codes, begins, words = zip(*held)
        return index_shard(np.concatenate(codes), np.concatenate(begins), pa.concat_tables(words))

    for batch in batches:
        for part in coded_text(batch):
            if held and size + len(part[0]) > SHARD_WORDS:
                yield from shard()
                held, size = [], 0
            held.append(part)
            size += len(part[0])
    if held:
        yield from shard()


def frequent_bits(keys: DataFrame) -> np.ndarray:
    """A bit for each of the keys (long); 64 of them in a row on their way to the driver."""
    at = F.pmod("key", F.lit(FILTER_BITS))
    words = keys.select(at.alias("at")).groupBy((F.col("at") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words.collect():  # FILTER_BITS / 64 rows at most
        bits[word] = value
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def passing(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bits[(keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)]


def pair_intervals(codes: np.ndarray, before: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extend every frequent word to the left: (first word, second word, start in the backward index, count)."""
    counts = np.bincount(before, minlength=len(codes) + 1)
    own = np.repeat(np.arange(len(counts)), counts)  # the word at each place, which its interval holds
    steps = np.sort(own * len(counts) + before)
    start = np.flatnonzero(np.r_[True, steps[1:] != steps[:-1]])
    second, first = np.divmod(steps[start], len(counts))
    good = np.r_[False, passing(codes, frequent)]
    kept = good[first] & good[second]
    return first[kept], second[kept], start[kept], np.diff(np.r_[start, len(steps)])[kept]


def count_pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for codes, before, _ in shards(batches):
        first, second, _, n = pair_intervals(codes, before, frequent)
        yield from in_batches({"a": codes[first - 1], "b": codes[second - 1], "n": n})


def count_triples(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Extend every frequent pair to the right in the backward index."""
    for codes, before, after in shards(batches):
        first, second, start, n = pair_intervals(codes, before, frequent)
        left = pair_key(codes[first - 1], codes[second - 1])
        kept = passing(left, pairs)
        second, start, n, left = second[kept], start[kept], n[kept], left[kept]
        steps = np.sort(np.repeat(np.arange(len(n)), n) * (len(codes) + 1) + after[concat_ranges(start, n)])
        begins = np.flatnonzero(np.r_[True, steps[1:] != steps[:-1]][: len(steps)])
        total = np.diff(np.r_[begins, len(steps)])
        pair, third = np.divmod(steps[begins], len(codes) + 1)
        kept = third > 0
        pair, third, total = pair[kept], codes[third[kept] - 1], total[kept]
        right = pair_key(codes[second[pair] - 1], third)
        kept = passing(right, pairs)
        yield from in_batches({"left": left[pair[kept]], "right": right[kept], "n": total[kept]})


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for codes, before, after in zip(*(batch.column(c) for c in ("codes", "before", "after"))):
            yield np.frombuffer(codes.as_buffer(), np.uint64), np.frombuffer(before.as_buffer(), np.int32), np.frombuffer(after.as_buffer(), np.int32)


def part_score(n: str, first: str, rest: str):
    """Millionths of n * n / (first * rest), rounded down; exact for counts of up to 16 digits."""
    wide = [f"cast({c} as decimal(16, 0))" for c in (n, n, first, rest)]
    return F.expr(f"(cast({wide[0]} * {wide[1]} as decimal(32, 0)) * 1000000) div cast({wide[2]} * {wide[3]} as decimal(38, 0))")


def mine_collocations(docs: DataFrame, group_col: str = "lang", text_col: str = "text", least: int = 10, top: int = 2000, contained: int = 50) -> DataFrame:
    """(group, rank, phrase, a, l, r, n, score): the ``top`` phrases of each group.

    ``a`` counts a phrase that occurs ``least`` times or more, ``l`` and ``r`` its two
    parts at the cut that scores lowest, and ``n`` all words of the group. Pairs are left
    out if ``contained`` percent of their occurrences lie in one frequent triple. Texts
    with a null group form the group "und"; null and empty texts have no words; repeated
    rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text"))
    index = saved(texts.mapInArrow(index_texts, INDEX), "word-index")
    words = saved(index.where("code is not null").groupBy("code", "group", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("group").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    sc, kept = docs.sparkSession.sparkContext, index.where("codes is not null").select("codes", "before", "after")

    frequent = sc.broadcast(frequent_bits(words.select(F.col("code").alias("key"))))
    pairs = kept.mapInArrow(lambda it: count_pairs(it, frequent.value), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    first = words.select(F.col("code").alias("a"), "group", F.col("word").alias("first"), F.col("n").alias("n_first"))
    second = words.select(F.col("code").alias("b"), F.col("word").alias("second"), F.col("n").alias("n_second"))
    pairs = saved(pairs.join(first, "a").join(second, "b").selectExpr(PAIR_KEY, "group", "first", "second", "n", "n_first", "n_second"), "word-pairs")

    common = sc.broadcast(frequent_bits(pairs.select("key")))
    triples = kept.mapInArrow(lambda it: count_triples(it, frequent.value, common.value), "left long, right long, n long")
    triples = saved(triples.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "word-triples")
    forget(index)

    held = triples.select(F.col("left").alias("key"), "n").union(triples.select("right", "n")).groupBy("key").agg(F.max("n").alias("within"))
    alone = pairs.join(held, "key", "left").where(F.coalesce(100 * F.col("within") < contained * F.col("n"), F.lit(True)))
    alone = alone.select("group", F.concat_ws(" ", "first", "second").alias("phrase"), F.col("n").alias("a"), F.col("n_first").alias("l"), F.col("n_second").alias("r"))
    alone = alone.withColumn("score", part_score("a", "l", "r"))

    begins = pairs.select(F.col("key").alias("left"), "group", "first", "second", F.col("n").alias("n_left"), "n_first")
    ends = pairs.select(F.col("key").alias("right"), F.col("second").alias("third"), F.col("n").alias("n_right"), F.col("n_second").alias("n_third"))
    whole = triples.join(begins, "left").join(ends, "right")
    whole = whole.withColumns({"one": part_score("n", "n_first", "n_right"), "two": part_score("n", "n_left", "n_third")})
    early = F.col("one") <= F.col("two")
    whole = whole.select(
        "group", F.concat_ws(" ", "first", "second", "third").alias("phrase"), F.col("n").alias("a"),
        F.when(early, F.col("n_first")).otherwise(F.col("n_left")).alias("l"), F.when(early, F.col("n_right")).otherwise(F.col("n_third")).alias("r"), F.least("one", "two").alias("score"),
    )
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = alone.union(whole).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language in the documents."""
    found = mine_collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
    return found.withColumnRenamed("group", "lang")
