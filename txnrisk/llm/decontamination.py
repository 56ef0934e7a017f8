"""Find benchmark passages in training documents with a positional inverted index.

A phrase of thirteen words can only occur where its rarest word does. So one pass
counts the benchmark's words in the corpus, and a second stores postings for each
phrase's rarest word alone: document, position, and the codes of the neighbouring
words. Joining the postings with the benchmark's own positions of a word and
comparing the neighbours offset by offset intersects the position lists of all
the phrase's words, starting from the shortest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import ALPHANUMERIC, LOWER, text_slices, word_bounds, word_codes
from txnrisk.llm.tables import LAST_ID, id_order, saved, text_tag
from txnrisk.sources.tables import read_table

PHRASE = 13
#: A document is contaminated if at least one in so many of its words lies in a benchmark phrase.
LEAST_SHARE = 20
#: Bits of the filter that tells the scans which words matter; its size does not depend on the data.
FILTER_BITS = 1 << 22
OUTSIDE_TEXT, OUTSIDE_ITEM = 0, 1


def coded_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the texts: first row, a code per word, and each row's first word.

    Words are runs of letters and digits, with A-Z in lower case.
    """
    for first, _, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets, ALPHANUMERIC)
        yield first, word_codes(data, starts, ends), rows


def neighbours(codes: np.ndarray, rows: np.ndarray, at: np.ndarray, reach: int, outside: int) -> np.ndarray:
    """Short codes of the words around each position; ``outside`` beyond the row's text."""
    row = np.searchsorted(rows, at, "right") - 1
    places = at[:, None] + np.arange(-reach, reach + 1)
    inside = (places >= rows[row][:, None]) & (places < rows[row + 1][:, None])
    short = np.maximum(codes >> np.uint64(32), np.uint64(2)).astype(np.uint32)
    return np.where(inside, short[np.clip(places, 0, len(codes) - 1)], np.uint32(outside))


def as_binary(values: np.ndarray) -> pa.Array:
    width = values.shape[1] * values.itemsize
    offsets = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def word_filter(words: DataFrame) -> np.ndarray:
    """Bits of all codes in ``words``; other codes may pass by chance and are joined away."""
    bits = np.zeros(FILTER_BITS, bool)
    bits[[r[0] for r in words.select(F.pmod("code", F.lit(FILTER_BITS))).distinct().toLocalIterator()]] = True
    return bits


def passing(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(bits[(codes & np.uint64(FILTER_BITS - 1)).view(np.int64)])


def item_words(items: DataFrame, id_col: str, text_col: str, phrase: int) -> DataFrame:
    """Every word of every benchmark item: item, its number of words, place, code and neighbours."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes, rows in coded_words(batch.column("text")):
                row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                at = np.arange(len(codes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(first + row)), batch.column("part").take(pa.array(first + row)), pa.array(np.diff(rows)[row]),
                     pa.array(at - rows[row]), pa.array(codes.view(np.int64)), as_binary(neighbours(codes, rows, at, phrase - 1, OUTSIDE_ITEM))],
                    names=["item", "part", "n_words", "place", "code", "near"],
                )

    texts = items.select(F.col(id_col).cast("string").alias("item"), F.xxhash64(text_col).alias("part"), F.col(text_col).alias("text"))
    return texts.mapInArrow(split, "item string, part long, n_words long, place long, code long, near binary")


def count_words(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Each document's number of words, and how often the corpus has each word that passes ``bits``."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], [np.zeros(0, np.uint64)]
            for _, codes, rows in coded_words(batch.column("text")):
                sizes.append(np.diff(rows))
                found.append(codes[passing(codes, shared.value)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            none = [pa.nulls(len(values), pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tag"), pa.nulls(len(sizes), pa.int64()), pa.array(sizes)], names=["id", "tag", "code", "n"])
            yield pa.RecordBatch.from_arrays([*none, pa.array(values.view(np.int64)), pa.array(counts)], names=["id", "tag", "code", "n"])

    return docs.mapInArrow(count, "id long, tag long, code long, n long")


def index_postings(docs: DataFrame, bits: np.ndarray, phrase: int) -> DataFrame:
    """Postings of the words that pass ``bits``: code, document, position and neighbours."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            for first, codes, rows in coded_words(batch.column("text")):
                at = passing(codes, shared.value)
                row = np.searchsorted(rows, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[at].view(np.int64)), pa.array(ids[first + row]), pa.array(tags[first + row]), pa.array(at - rows[row]),
                     as_binary(neighbours(codes, rows, at, phrase - 1, OUTSIDE_TEXT))],
                    names=["code", "id", "tag", "position", "around"],
                )

    return docs.mapInArrow(post, "code long, id long, tag long, position long, around binary")


def compare_neighbours(batches: Iterator[pa.RecordBatch], phrase: int, proximity: bool) -> Iterator[pa.RecordBatch]:
    """Where the words around a shared word agree over a whole phrase, or are all near."""
    width = 2 * phrase - 1
    for batch in batches:
        if not batch.num_rows:
            continue
        around, near = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, width) for c in ("around", "near"))
        same = around == near
        left = np.logical_and.accumulate(same[:, phrase - 1 :: -1], axis=1).sum(axis=1) - 1
        right = np.logical_and.accumulate(same[:, phrase - 1 :], axis=1).sum(axis=1) - 1
        needed = np.minimum(batch.column("n_words").to_numpy(), phrase)
        exact = left + right + 1 >= needed
        hit = exact
        if proximity:
            half = phrase // 2
            core = near[:, phrase - 1 - half : phrase + half]
            close = ((core[:, :, None] == around[:, None, :]).any(axis=2) | (core == OUTSIDE_ITEM)).all(axis=1)
            hit = exact | close
            left, right = np.where(exact, left, 0), np.where(exact, right, 0)
        pick = np.flatnonzero(hit)
        rows = batch.select(["id", "tag", "item"]).take(pa.array(pick))
        begins = batch.column("position").to_numpy()[pick] - left[pick]
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(begins), pa.array((left + right + 1)[pick]), pa.array(exact[pick])], names=["id", "tag", "item", "start", "n", "exact"])


def find_phrases(docs: DataFrame, items: DataFrame, phrase: int = PHRASE, proximity: bool = False, item_id: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Matches (id, tag, item, start, n, exact) and sizes (id, tag, n) of ``docs`` (id, tag, text).

    An exact match is a run of words that stands in the item too and holds
    ``phrase`` of its words or, if it is shorter, all. With ``proximity`` a rare
    word also matches, with ``exact`` false, if the item's words around it all
    stand near it in the document, in any order.
    """
    words = saved(item_words(items, item_id, item_text, phrase), "benchmark-words")
    counted = saved(count_words(docs, word_filter(words)), "benchmark-word-counts")
    known = counted.where("code is not null").groupBy("code").agg(F.sum("n").alias("found"))
    spread = words.select("part", "n_words", "place", "code").distinct().join(known, "code")
    # each phrase's rarest word, by the phrase's first place
    phrases = spread.withColumn("first", F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - phrase + 1), F.greatest(F.lit(0), F.least("place", F.col("n_words") - phrase)))))
    rarest = phrases.groupBy("part", "first").agg(F.min(F.struct("found", "code", "place")).alias("word"), F.count("*").alias("present"), F.first(F.least("n_words", F.lit(phrase))).alias("needed"))
    chosen = rarest.where("present = needed").select("part", F.col("word.place").alias("place")).distinct()
    anchors = saved(words.join(chosen, ["part", "place"]), "benchmark-rare-words")
    postings = saved(index_postings(docs, word_filter(anchors), phrase), "postings")
    pairs = postings.join(anchors.select("code", "item", "n_words", "near"), "code")
    matches = pairs.mapInArrow(lambda it: compare_neighbours(it, phrase, proximity), "id long, tag long, item string, start long, n long, exact boolean")
    return matches, counted.where("code is null").select("id", "tag", "n")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrase: int = PHRASE) -> DataFrame:
    """Per row of ``docs``: id, tag, n_words, n_hit, items (sorted) and contaminated.

    A word is hit if it lies in a phrase of an item. Null and empty texts have no
    words and are clean, and so is everything if there are no items. Hits of items
    without an id count, but cannot be listed.
    """
    texts = docs.select(id_order(id_col).alias("id"), text_tag(text_col).alias("tag"), F.col(text_col).alias("text"))
    matches, sizes = find_phrases(texts, items, phrase)
    # words covered by overlapping runs, counted in one pass over each document's runs
    runs = matches.groupBy("id", "tag", "start").agg(F.max("n").alias("n"), F.collect_set("item").alias("items"))
    order = Window.partitionBy("id", "tag").orderBy("start")
    covered = F.coalesce(F.max(F.col("start") + F.col("n")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("start") + F.col("n") - F.greatest("start", covered))
    hits = runs.withColumn("fresh", fresh).groupBy("id", "tag").agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = sizes.join(hits, ["id", "tag"], "left").withColumnRenamed("n", "n_words")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "id", "tag", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * LEAST_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark phrases, the items they come from, and the verdict."""
    overlap = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return overlap.select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
