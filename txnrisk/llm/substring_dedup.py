"""Remove passages of words that an earlier document already has.

Stretches that equal an earlier one as a whole, and so nearly all of an exact copy,
are found by hashes of their content, which are far less to shuffle than the text.
Only the edges of repeats, where equal and different words meet, are parsed
relative to the corpus. These fragments are dealt by content over reference
blocks, so that each is factored against every block that could hold it and no
other. In a block, documents come in the order of
their ids and each is factored greedily: at each place the longest factor that
the indexed texts so far contain, else one new word, which enters the index. A
factor of at least a window's length is a repeated passage; the next look-up
starts at the first window that crosses its end, so that windows spanning two
factors are checked too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.arrays import NOT_SPACE, text_slices, word_bounds
from txnrisk.llm.repeats import Windows, covered_symbols, cut_texts, mark_repeats, with_spans
from txnrisk.sources.tables import read_table

WORD_BYTES = 8


def factor_block(texts: list[np.ndarray], rows: dict, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of at least a window, as (fragment, first window, number of windows).

    Fragments are sorted by seed and id. Only fragments with one seed can share
    a window, so each seed is a reference of its own.
    """
    length = windows.length * WORD_BYTES
    found: list[tuple[int, int, int]] = []
    reference: dict[bytes, tuple[bytes, int]] = {}
    new: dict[bytes, tuple[bytes, int]] = {}
    before = (None, None)
    for k, key in enumerate(zip(rows["seed"].tolist(), rows["id"].tolist())):
        if key[0] != before[0]:
            reference, new = {}, {}
        elif key[1] != before[1]:
            reference |= new
            new = {}
        before = key
        text, at = texts[k].tobytes(), 0
        while at + length <= len(text):
            window = text[at : at + length]
            match = reference.get(window)
            if match is None:
                new.setdefault(window, (text, at))
                at += WORD_BYTES
                continue
            source, place = match
            size = length
            while at + size < len(text) and text[at + size : at + size + WORD_BYTES] == source[place + size : place + size + WORD_BYTES]:
                size += WORD_BYTES
            count = (size - length) // WORD_BYTES + 1
            found.append((k, at // WORD_BYTES, count))
            at += count * WORD_BYTES
    which, start, n = np.array(found, np.int64).reshape(-1, 3).T
    return which, start, n


def keep_words(texts: pa.Array, spans: pa.ListArray, length: int) -> dict[str, pa.Array]:
    """Each text's words outside the repeated windows, joined by one space, and both counts."""
    kept, words, removed = [], [], []
    for first, end, data, offsets in text_slices(texts):
        starts, ends, rows = word_bounds(data, offsets, NOT_SPACE)
        gone = covered_symbols(spans, first, end, rows, length)
        words.append(np.diff(rows))
        removed.append(np.diff(np.r_[0, np.cumsum(gone)][rows]))
        stay = np.flatnonzero(~gone)
        row = np.searchsorted(rows, stay, "right") - 1
        followed = np.r_[row[1:] == row[:-1], False][: len(stay)]
        out = data.copy()
        out[ends[stay[followed]]] = 0x20
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts[stay]] = 1
        stops = ends[stay] + followed
        np.subtract.at(edge, stops, 1)
        inside = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
        lengths = np.diff(np.r_[0, np.cumsum(inside)][offsets])
        kept.append(pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(np.r_[0, np.cumsum(lengths)]), pa.py_buffer(out[inside].tobytes())).cast(pa.string()))
    return {
        "kept_text": pa.concat_arrays(kept),
        "n_words": pa.array(np.concatenate(words), pa.int64()),
        "n_removed": pa.array(np.concatenate(removed), pa.int64()),
    }


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller id. Texts are judged as they came in. Null and empty
    texts keep an empty text with no words; texts shorter than the window stay
    whole; rows with the same id never remove each other's words; null ids come
    last.
    """
    windows = Windows(length=window, seed=min(4, window), words=True, within=False)
    spans = mark_repeats(docs, id_col, text_col, windows, factor_block)
    return cut_texts(
        with_spans(docs, id_col, text_col, spans), text_col,
        lambda texts, found: keep_words(texts, found, window), "kept_text string, n_words long, n_removed long",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and the digest of what is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
