"""Predict a text's language from its words, backing off to character n-grams.

A word that the model knows adds its log frequency in each language. An unseen
word is looked up by its character n-grams, from the longest size down, and the
first size at which the model knows any of them counts. The model is fitted on a
bounded sample and keeps a bounded number of words and n-grams, so it can be
sent to every executor; scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import RangeHashes, concat_ranges, mix64
from txnrisk.llm.sampling import held_out
from txnrisk.sources.tables import read_table

#: Documents to fit on, over all languages.
FIT_ROWS = 5_000
#: Documents that each language has in the fit at least, if there are as many.
LANGUAGE_ROWS = 1_000
#: Entries kept for words and for each n-gram size: every language's most frequent, in equal parts, but no fewer than the second number.
MAX_ENTRIES, LANGUAGE_ENTRIES = 100_000, 1_000
#: Character n-gram sizes in the order of the backoff; size 0 stands for whole words.
SIZES = (4, 3, 2, 1)
SLICE_CHARS = 1 << 18


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def words_of(texts: list[str | None]) -> Iterator[tuple[int, RangeHashes, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: first row, hashes over characters, and each word's start, end and row.

    Words are runs of letters in lower case.
    """
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size + len(texts[end] or "") <= SLICE_CHARS):
            size += len(texts[end] or "")
            end += 1
        lowered = [(t or "").lower() + " " for t in texts[row:end]]
        characters = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        flags = np.zeros(len(characters) + 1, bool)
        flags[1:] = letters()[characters]  # every text ends in a space
        starts = np.flatnonzero(flags[1:] & ~flags[:-1])
        ends = np.flatnonzero(flags[:-1] & ~flags[1:])
        rows = np.searchsorted(np.cumsum([len(t) for t in lowered]), starts, "right")
        yield row, RangeHashes(mix64(characters.astype(np.uint64) + np.uint64(1))), starts, ends, rows
        row = end


def gram_places(starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every n-gram inside the words, and the word it belongs to."""
    counts = np.maximum(ends - starts - size + 1, 0)
    return concat_ranges(starts, counts), np.repeat(np.arange(len(starts)), counts)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]  # size: sorted codes, log frequency by language

    def look_up(self, size: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which codes are known, and the log frequencies of those."""
        known, scores = self.tables[size]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        found = known[at] == codes
        return found, scores[at[found]]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        n, m = len(texts), len(self.languages)
        total, has_letter = np.zeros((n, m)), np.zeros(n, bool)
        for first, hashes, starts, ends, rows in words_of(texts):
            rows = first + rows
            has_letter[rows] = True
            if not m:
                continue
            found, scores = self.look_up(0, hashes.of(starts, ends))
            parts, owners = [scores], [rows[found]]
            starts, ends, rows = starts[~found], ends[~found], rows[~found]
            for size in SIZES:
                at, word = gram_places(starts, ends, size)
                hit, scores = self.look_up(size, hashes.of(at, at + size))
                count = np.bincount(word[hit], minlength=len(starts))
                parts.append(scores / count[word[hit]][:, None])
                owners.append(rows[word[hit]])
                starts, ends, rows = starts[count == 0], ends[count == 0], rows[count == 0]
            owner, score = np.concatenate(owners), np.concatenate(parts)
            for k in range(m):
                total[:, k] += np.bincount(owner, score[:, k], n)
        if not m:
            return ["und"] * n, np.zeros(n)
        best = total.argmax(axis=1)
        chance = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
        return [self.languages[k] if known else "und" for k, known in zip(best, has_letter)], np.where(has_letter, chance, 0.0)


def language_sample(docs: DataFrame, rows: int, least: int) -> DataFrame:
    """About ``rows`` rows of ``docs`` (id, lang, text), evenly over all ids, and more of languages that would have under ``least``."""
    counts = {lang: n for lang, n in docs.groupBy("lang").count().collect()}
    total = sum(counts.values())
    if total <= rows:
        return docs
    limits = [(lang, int((1 << 30) * min(1, max(rows / total, least / n)))) for lang, n in counts.items()]
    part = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30))
    return docs.join(F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, below long")), "lang").where(part < F.col("below"))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = FIT_ROWS, least: int = LANGUAGE_ROWS) -> LanguageModel:
    """Fit on about ``rows`` documents with a language that are not held out, and ``least`` of rare languages."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(id_col))
    sample = language_sample(known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), rows, least).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, lang = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True) if batch.num_rows else ([], None)
            for first, hashes, starts, ends, rows in words_of(batch.column("text").to_pylist()):
                spoken = lang[first + rows]
                for size in (0, *SIZES):
                    at, word = gram_places(starts, ends, size) if size else (starts, np.arange(len(starts)))
                    codes = hashes.of(at, at + size if size else ends)
                    for k in np.unique(spoken):
                        values, counts = np.unique(codes[spoken[word] == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(values), size, np.int32)), pa.array(values.view(np.int64)), pa.array([names[k]] * len(values), pa.string()), pa.array(counts)],
                            names=["size", "code", "lang", "n"],
                        )

    counted = sample.mapInArrow(count, "size int, code long, lang string, n long").groupBy("size", "code", "lang").agg(F.sum("n").alias("n"))
    entries = counted.groupBy("size", "code").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    tables, languages = {}, set()
    frames = {}
    found = counted.select("lang").distinct().count()
    often = Window.partitionBy("size", "lang").orderBy(F.desc("n"), "code")
    quota = max(LANGUAGE_ENTRIES, MAX_ENTRIES // max(found, 1))
    chosen = counted.withColumn("place", F.row_number().over(often)).where(F.col("place") <= quota).select("size", "code").distinct()
    entries = entries.where("total > 1").join(chosen, ["size", "code"]).persist()
    for size in (0, *SIZES):
        frame = entries.where(F.col("size") == size).orderBy("code").select("code", "by_lang").toPandas()
        frames[size] = (frame["code"].to_numpy(np.int64).view(np.uint64), frame["by_lang"].tolist())
        languages.update(*frames[size][1])
    entries.unpersist()
    names = sorted(languages)
    for size, (codes, counts) in frames.items():
        if not len(codes):
            codes, counts = np.zeros(1, np.uint64), [{}]
        n = np.array([[c.get(name, 0) for name in names] for c in counts], float).reshape(len(codes), len(names)) + 0.5
        order = np.argsort(codes)
        tables[size] = (codes[order], np.log(n / n.sum(axis=0))[order])
    return LanguageModel(names, tables)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred`` and ``lang_score`` (the chance of that language).

    Texts that are null or have no letter give ``und`` and 0, as do all texts if
    nothing could be learned.
    """
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "lang_score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(names, pa.string()), pa.array(scores)], names=[*kept, "lang_pred", "lang_score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept), "lang_pred string, lang_score double"])
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs)
    return predict_languages(docs.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
