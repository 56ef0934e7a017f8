"""Score documents for quality with boosted trees over statistics of their text.

The statistics are shares of characters and words of certain kinds over the
whole text. The trees are fitted on a bounded sample of labelled documents;
scoring is one pass over all documents and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.arrays import NOT_SPACE, text_slices, word_bounds, word_codes
from txnrisk.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from txnrisk.llm.sampling import hash_sample, held_out
from txnrisk.sources.tables import read_table

#: Labelled documents to fit on; more would not fit better, and this bounds what the driver holds.
FIT_ROWS = 20_000
#: Documents below this score are rejected.
LEAST_SCORE = 0.3

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "lines", "capitals", "digits", "stops", "exclamations", "symbols",
    "wide", "repeated_words", "repeated_pairs", "capital_words", "symbol_ends", "short_words", "long_words", "bare_words",
)


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


CAPITAL = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _bytes_of("0123456789")
STOP = _bytes_of(".,;:?'\"()-")
SYMBOL = _bytes_of("!#$%&*+/<=>@[\\]^_`{|}~")
EXCLAMATION = _bytes_of("!")
LINE = _bytes_of("\n")
WIDE = np.arange(256) >= 0x80


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per name in ``STATISTICS``."""
    parts = []
    for _, _, data, offsets in text_slices(texts):
        starts, ends, rows = word_bounds(data, offsets, NOT_SPACE)
        words, size = np.diff(rows), np.diff(offsets)

        def share(flags: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(flags)][bounds]) / np.maximum(of, 1)

        codes = word_codes(data, starts, ends)
        row = np.repeat(np.arange(len(words)), words)
        again, pair = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
        again[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
        pair[2:] = (codes[2:] == codes[:-2]) & (row[2:] == row[:-2])
        last, width = data[ends - 1], ends - starts
        capital = CAPITAL[data]
        capitals = np.r_[0, np.cumsum(capital)]
        parts.append(np.stack([
            np.log1p(size), np.log1p(words), size / np.maximum(words, 1), share(LINE[data], offsets, size), share(capital, offsets, size),
            *(share(kind[data], offsets, size) for kind in (DIGIT, STOP, EXCLAMATION, SYMBOL, WIDE)),
            share(again, rows, words), share(pair, rows, words), share(capitals[ends] - capitals[starts] > 1, rows, words),
            share(SYMBOL[last], rows, words), share(width <= 3, rows, words), share(width > 14, rows, words), share(SYMBOL[last] & (width == 1), rows, words),
        ], axis=1))
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = FIT_ROWS) -> BoostedTrees:
    """Fit on about ``rows`` labelled documents that are not held out.

    Labels other than 0 and 1 are left out; of several for one document the
    highest counts. Without labels of both kinds every text gets the same score.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = F.broadcast(hash_sample(known, "id", rows))  # at most about ``rows`` ids
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("id", "label", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.int64()), batch.column("label").cast(pa.int32()), pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))],
                names=["id", "label", "statistics"],
            )

    sample = texts.mapInArrow(measure, "id long, label int, statistics array<double>").toPandas().sort_values("id", kind="stable")
    features = np.array(sample["statistics"].tolist()).reshape(-1, len(STATISTICS))
    return fit_boosted_trees(features, sample["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score", keep_text: bool = True) -> DataFrame:
    """``docs`` with the probability that each text is good (replaced if the column exists).

    Null counts as an empty text, and empty texts get a score like any other.
    """
    kept = [c for c in docs.columns if c != score_col and (keep_text or c != text_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(text_statistics(batch.column("_text")))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(scores)], names=[*kept, score_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept), f"`{score_col}` double"])
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, keep_text=False).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
