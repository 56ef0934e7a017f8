"""Windows of text that repeat between documents, found without comparing pairs.

Two documents that share a window of W symbols (words or bytes) also share the
window's seed: the run of a few symbols in it that has the smallest hash. So a
document is cut into groups of consecutive windows with the same seed, about one
group per half window, and only the groups are shuffled, by seed:

1. ``group_rows`` makes the groups. Equal groups of one Arrow batch are settled
   there, so that a text copied a million times sends one row per batch.
2. ``settle_groups`` meets all groups of a seed. A group that also stands in an
   earlier document is a repeat as a whole. A seed with different groups marks
   the edge of a repeat, and these few groups are left open.
3. ``resolve_edges`` fetches the text of the open groups and hands blocks of it
   to the caller's matcher, which says exactly which windows came earlier.
4. ``mark_repeats`` joins the spans found back to their documents.

"Earlier" means a smaller document id; ids that are null come last, and rows
that share an id are never earlier than each other. With ``within`` also a
smaller start in the same document counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    BYTE_CODES,
    NOT_SPACE,
    RangeHashes,
    concat_ranges,
    mix64,
    sliding_min,
    text_slices,
    word_bounds,
    word_codes,
)
from txnrisk.llm.tables import id_order, saved, text_tag

GROUP = "seed long, content long, id long, tag long, start long, n int, done boolean"
GROUP_TYPES = {"seed": np.int64, "content": np.int64, "id": np.int64, "tag": np.int64, "start": np.int64, "n": np.int32, "done": np.bool_}
FRAGMENT = "seed long, id long, tag long, start long, n int, symbols binary"
SPAN = "id long, tag long, start long, n int"
#: Longest group in windows; longer ones, as in a word repeated over and over, are cut.
#: Groups that may repeat within themselves are cut into single windows if that counts.
GROUP_WINDOWS = 128
#: Bytes of fragments that a matcher gets at once, if no seed has more.
BLOCK_BYTES = 1 << 20

Rows = dict[str, np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``length`` consecutive words or bytes."""

    length: int
    seed: int
    words: bool
    within: bool

    @property
    def dtype(self) -> type:
        return np.uint64 if self.words else np.uint8

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A slice's symbols and its rows' offsets in them."""
        if not self.words:
            return data, offsets
        starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
        return word_codes(data, starts, ends), first


def take(rows: Rows, index) -> Rows:
    return {k: v[index] for k, v in rows.items()}


def stack(parts: list[Rows]) -> Rows:
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def to_batch(rows: Rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in rows.values()], names=list(rows))


def from_batch(batch: pa.RecordBatch, names) -> Rows:
    return {k: batch.column(k).to_numpy(zero_copy_only=False) for k in names}


def slice_groups(symbols: np.ndarray, offsets: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Seed, content, start and window count of each group in a slice."""
    codes = symbols if windows.words else BYTE_CODES[symbols]
    hashes = RangeHashes(codes)
    runs, reach = hashes.runs(windows.seed), windows.length - windows.seed + 1
    seeds = sliding_min(runs, reach)
    if not len(seeds):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    inside = np.zeros(len(seeds) + 2, bool)
    inside[1:-1] = True
    short = np.minimum(np.diff(offsets), windows.length - 1)
    crossing = concat_ranges(offsets[1:] - short, short)
    inside[1 + crossing[crossing < len(seeds)]] = False
    new = np.ones(len(seeds) + 1, bool)
    new[1:-1] = seeds[1:] != seeds[:-1]
    starts = np.flatnonzero(inside[1:-1] & (new[:-1] | ~inside[:-2]))
    counts = np.flatnonzero(inside[1:-1] & (new[1:] | ~inside[2:])) + 1 - starts
    size = np.full(len(counts), GROUP_WINDOWS)
    if windows.within:
        size[repeating_groups(runs, seeds, starts, counts, reach)] = 1
    pieces = -(-counts // size)
    if len(pieces) and pieces.max() > 1:
        nth, size = concat_ranges(np.zeros(len(pieces), np.int64), pieces), np.repeat(size, pieces)
        starts = np.repeat(starts, pieces) + nth * size
        counts = np.minimum(np.repeat(counts, pieces) - nth * size, size)
    return seeds[starts], hashes.of(starts, starts + counts - 1 + windows.length), starts, counts


def repeating_groups(runs: np.ndarray, seeds: np.ndarray, starts: np.ndarray, counts: np.ndarray, reach: int) -> np.ndarray:
    """Which groups hold their seed more than once, so that their own windows may repeat."""
    edge = np.zeros(reach - 1, np.uint64)
    chosen = np.flatnonzero(~sliding_min(~np.concatenate([edge, seeds, edge]), reach) == runs)
    first = np.searchsorted(chosen, starts)
    held = np.searchsorted(chosen, starts + counts + reach - 1) - first
    same = runs[chosen[concat_ranges(first, held)]] == np.repeat(seeds[starts], held)
    total = np.r_[0, np.cumsum(same)]
    ends = np.cumsum(held)
    return total[ends] - total[ends - held] > 1


def settle_equal(rows: Rows, within: bool) -> np.ndarray:
    """Which rows have an equal group (seed and content) in an earlier document or place."""
    key = mix64(rows["seed"].view(np.uint64)) ^ rows["content"].view(np.uint64)
    order = np.argsort(key)
    ordered = key[order]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    several = order[same[:-1] | same[1:]]
    covered = np.zeros(len(key), bool)
    if len(several):
        some, key = take(rows, several), key[several]
        order = np.lexsort((some["start"], some["tag"], some["id"], key))
        key, some = key[order], take(some, order)
        first = np.r_[True, key[1:] != key[:-1]]
        least = some["id"][np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        later = some["id"] > least
        if within:
            own = first | np.r_[True, (some["id"][1:] != some["id"][:-1]) | (some["tag"][1:] != some["tag"][:-1])]
            later |= some["start"] > some["start"][np.maximum.accumulate(np.where(own, np.arange(len(key)), 0))]
        covered[several[order]] = later
    return covered


def group_rows(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        tags = batch.column("tag").to_numpy(zero_copy_only=False)
        parts = []
        for first, _, data, offsets in text_slices(batch.column("text")):
            symbols, offsets = windows.symbols(data, offsets)
            seeds, content, starts, counts = slice_groups(symbols, offsets, windows)
            row = np.searchsorted(offsets, starts, "right") - 1
            parts.append({
                "seed": seeds.view(np.int64), "content": content.view(np.int64), "id": ids[first + row], "tag": tags[first + row],
                "start": starts - offsets[row], "n": counts.astype(np.int32), "done": np.zeros(len(starts), bool),
            })
        if not parts:
            continue
        rows = stack(parts)
        covered = settle_equal(rows, windows.within)
        yield to_batch(take(rows, ~covered))
        if covered.any():
            done = joined_spans(take(rows, covered))
            done["seed"] = mix64((done["id"] + done["start"]).view(np.uint64)).view(np.int64)
            done["done"][:] = True
            yield to_batch(done)


def joined_spans(rows: Rows) -> Rows:
    """Join groups of the same document that follow one another."""
    order = np.lexsort((rows["start"], rows["tag"], rows["id"]))
    rows = take(rows, order)
    new = np.ones(len(order), bool)
    new[1:] = (rows["id"][1:] != rows["id"][:-1]) | (rows["tag"][1:] != rows["tag"][:-1]) | (rows["start"][1:] != rows["start"][:-1] + rows["n"][:-1])
    begins = np.flatnonzero(new)
    totals = np.add.reduceat(rows["n"], begins).astype(np.int32) if len(begins) else rows["n"]
    return take(rows, begins) | {"n": totals}


def by_seed(batches: Iterator[pa.RecordBatch], names, least: int) -> Iterator[Rows]:
    """Join sorted batches into blocks of ``least`` rows or more that hold each seed whole."""
    parts, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = from_batch(batch, names)
        parts.append(rows)
        n += batch.num_rows
        seeds = rows["seed"]
        if n >= least and (seeds[0] != seeds[-1] or len(parts) > 1 and parts[-2]["seed"][-1] != seeds[0]):
            cut = int(np.searchsorted(seeds, seeds[-1]))
            parts[-1] = take(rows, slice(0, cut))
            yield stack(parts)
            parts, n = [take(rows, slice(cut, None))], len(seeds) - cut
    if n:
        yield stack(parts)


def settle_groups(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """Spans covered as a whole (done) and the open groups; groups that met no other are dropped."""
    for rows in by_seed(batches, GROUP_TYPES, 50_000):
        done = take(rows, rows["done"])
        rows = take(rows, ~rows["done"])
        new = np.ones(len(rows["seed"]) + 1, bool)
        new[1:-1] = rows["seed"][1:] != rows["seed"][:-1]
        rows = take(rows, ~(new[:-1] & new[1:]))
        covered = settle_equal(rows, windows.within)
        rows["done"] = covered
        nth = np.cumsum(np.r_[True, rows["seed"][1:] != rows["seed"][:-1]]) - 1 if len(covered) else np.zeros(0, int)
        begins = np.flatnonzero(np.r_[True, nth[1:] != nth[:-1]]) if len(nth) else nth
        if len(nth):
            mixed = np.minimum.reduceat(rows["content"], begins) != np.maximum.reduceat(rows["content"], begins)
            mixed &= np.maximum.reduceat(rows["n"], begins) > 1  # single windows are settled by their content
            rows = take(rows, covered | mixed[nth])
        yield to_batch(stack([done, rows]))


def cut_fragments(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """The symbols of each open group."""
    for batch in batches:
        groups = batch.column("groups")
        counts = np.diff(groups.offsets.to_numpy())
        flat = groups.flatten()
        seed, start, n = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("seed", "start", "n"))
        at = np.r_[0, np.cumsum(counts)]
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        tags = batch.column("tag").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(batch.column("text")):
            symbols, offsets = windows.symbols(data, offsets)
            own = slice(at[first], at[end])
            row = np.repeat(np.arange(end - first), counts[first:end])
            begins = offsets[row] + start[own]
            lengths = n[own].astype(np.int64) - 1 + windows.length
            body = symbols[concat_ranges(begins, lengths)].tobytes()
            ends = np.r_[0, np.cumsum(lengths)] * np.dtype(windows.dtype).itemsize
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed[own]), pa.array(ids[first + row]), pa.array(tags[first + row]), pa.array(start[own]), pa.array(n[own]),
                 pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(body)])],
                names=["seed", "id", "tag", "start", "n", "symbols"],
            )


def match_fragments(batches: Iterator[pa.RecordBatch], windows: Windows, matcher: Callable) -> Iterator[pa.RecordBatch]:
    size = np.dtype(windows.dtype).itemsize
    for rows in by_seed(batches, ("seed", "id", "tag", "start", "n", "symbols"), BLOCK_BYTES // (size * 2 * windows.length)):
        texts = [np.frombuffer(x, windows.dtype) for x in rows.pop("symbols")]
        which, start, n = matcher(texts, rows, windows)
        yield to_batch({"id": rows["id"][which], "tag": rows["tag"][which], "start": rows["start"][which] + start, "n": n.astype(np.int32)})


def covered_symbols(spans: pa.ListArray, first: int, end: int, offsets: np.ndarray, length: int) -> np.ndarray:
    """Which symbols of the slice of rows ``first .. end - 1`` lie in a repeated window."""
    counts = np.diff(spans.offsets.to_numpy())
    at = np.r_[0, np.cumsum(counts)]
    flat = spans.flatten()
    own = slice(at[first], at[end])
    begins = flat.field("start").to_numpy(zero_copy_only=False)[own] + np.repeat(offsets[:-1], counts[first:end])
    ends = begins + flat.field("n").to_numpy(zero_copy_only=False)[own] - 1 + length
    size = int(offsets[-1]) + 1
    return (np.cumsum(np.bincount(begins, minlength=size) - np.bincount(ends, minlength=size)) > 0)[:-1]


def with_spans(docs: DataFrame, id_col: str, text_col: str, spans: DataFrame) -> DataFrame:
    """``docs`` with their ``spans`` (an empty list where nothing repeats)."""
    keyed = docs.withColumns({"_repeat_id": id_order(id_col), "_repeat_tag": text_tag(text_col)})
    spans = spans.select(F.col("id").alias("_repeat_id"), F.col("tag").alias("_repeat_tag"), F.col("spans").alias("_spans"))
    none = F.array().cast("array<struct<start:long,n:int>>")
    return (
        keyed.join(spans.hint("shuffle_hash"), ["_repeat_id", "_repeat_tag"], "left")
        .select(*[keyed[c] for c in docs.columns], F.coalesce("_spans", none).alias("_spans"))
    )


def cut_texts(docs: DataFrame, text_col: str, cut: Callable, results: str) -> DataFrame:
    """Run ``cut(texts, spans)`` over every Arrow batch and add its result columns to ``docs``, in place of others of these names."""
    replaced = {"_spans", *(column.split()[0] for column in results.split(", "))}
    kept = [c for c in docs.columns if c not in replaced]

    def run(batches):
        for batch in batches:
            added = cut(batch.column("_text"), batch.column("_spans"))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + list(added.values()), names=kept + list(added))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in replaced), results])
    return docs.select("*", F.col(text_col).alias("_text")).mapInArrow(run, schema)


def mark_repeats(docs: DataFrame, id_col: str, text_col: str, windows: Windows, matcher: Callable) -> DataFrame:
    """(id, tag, spans): for each document with repeats, the windows that came earlier.

    ``matcher(texts, rows, windows)`` gets fragments of text with their ``seed``,
    ``id``, ``tag`` and ``start`` and returns, as three arrays, which fragment
    holds a span of repeated windows, where in it the span starts, and how many
    windows it has.
    """
    texts = docs.select(id_order(id_col).alias("id"), text_tag(text_col).alias("tag"), F.col(text_col).alias("text")).where("text is not null")
    groups = texts.mapInArrow(lambda it: group_rows(it, windows), GROUP)
    settled = saved(
        groups.repartition("seed").sortWithinPartitions("seed").mapInArrow(lambda it: settle_groups(it, windows), GROUP),
        "repeat-groups",
    )
    open_groups = settled.where("not done").groupBy("id", "tag").agg(F.collect_list(F.struct("seed", "start", "n")).alias("groups"))
    fragments = (
        texts.join(open_groups.hint("shuffle_hash"), ["id", "tag"])
        .select("id", "tag", "text", "groups")
        .mapInArrow(lambda it: cut_fragments(it, windows), FRAGMENT)
    )
    edges = (
        fragments.repartition("seed").sortWithinPartitions("seed", "id", "start")
        .mapInArrow(lambda it: match_fragments(it, windows, matcher), SPAN)
    )
    spans = settled.where("done").select("id", "tag", "start", "n").unionByName(edges)
    return spans.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
