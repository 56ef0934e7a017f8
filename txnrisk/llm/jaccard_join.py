"""Group documents whose sets of word n-grams overlap, without losing a link.

Two sets with a Jaccard similarity of 3/4 or more share one of their first
grams in any order that all documents keep, if enough of them are taken: the
prefix, about a quarter of the set. Each further gram in the prefixes is one more
that they must share. The order puts the corpus's most frequent
grams last, so passages that many documents quote hardly bring them together.

Documents that meet in enough prefix grams are candidates; the rest, most of a corpus,
leave before their sets are written. First each candidate is compared with
a few others, in rounds: members of the group most common among those that share
its grams, one of them the least changed. That already ties large groups of copies together. Then
whatever still stands apart is compared with all others that share enough of its prefix, unless their
parity bits (whether an even or odd number of grams fall on each bit) differ in
more places than the grams of similar sets can. A few of these partners come first, as the
links to them may already tie it to the rest. The comparison is a join with a prefix tree: a document's partners are sorted by their
grams, so that neighbours share a path from the root. Walking along them keeps the overlap
counted so far at every depth of the path, and a path is left as soon as the
grams that remain cannot reach the overlap needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import LOWER, NOT_SPACE, RangeHashes, concat_ranges, mix64, text_slices, word_bounds, word_codes
from txnrisk.llm.components import connected_components
from txnrisk.llm.tables import LAST_ID, forget, id_order, probably_in, saved, text_tag
from txnrisk.sources.tables import read_table

GRAM_WORDS = 5
#: The most frequent grams that are put last; the rest go by hash. Only cost depends on it.
FREQUENT = 200_000
FREQUENT_FROM = 20
FILTER_BITS = 1 << 22
#: Rounds in which each set is compared with a few others before all that are left are, and how many.
STAR_ROUNDS = 3
STAR_HUBS = 3
#: In these rounds, sets of more than ``SMALL_SET`` grams are looked up by one in so many of them.
STAR_SHARE = 4
SMALL_SET = 256
#: A hub that a set met in less than this share of the grams they must have in common is not tried in these rounds.
STAR_LEAST = 1 / 16
#: Partners that a set is compared with before the components it is then in spare it the others.
FIRST_PARTNERS = 16
#: Columns of a set's parity bits, 64 in each.
PARITY = [f"parity{k}" for k in range(8)]
#: A prefix has one gram more for so many grams of its set.
GRAMS_PER_SPARE = 32
#: The last join asks for one in so many of these further grams: with fewer, a pair meets in fewer rows, but more pairs are compared.
SPARE_SHARE = 4
#: Bytes of a gram's hash that a set keeps.
GRAM_BYTES = 6
#: Partners of one document that are compared in one task.
PARTNERS = 2000


def gram_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of the texts: first row, number of rows, each row's distinct grams in ascending order, and their rows.

    A text of fewer words is one gram; one without words has none.
    """
    for first, _, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets, NOT_SPACE)
        hashes = RangeHashes(word_codes(data, starts, ends))
        size = np.diff(rows)
        counts = np.where(size > 0, np.maximum(size - words + 1, 1), 0)
        row = np.repeat(np.arange(len(counts)), counts)
        at = concat_ranges(rows[:-1], counts)
        grams = hashes.of(at, np.minimum(at + words, rows[row + 1]))
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        yield first, len(counts), grams[new], row[new]


def frequent_grams(texts: DataFrame, words: int) -> np.ndarray:
    """Bits of the most frequent grams. Grams that no batch has twice are rare enough to leave out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g for _, _, g, _ in gram_sets(batch.column("text"), words)] or [np.zeros(0, np.uint64)]
            grams = np.sort(np.concatenate(grams))
            begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
            n = np.diff(np.r_[begins, len(grams)])
            yield pa.RecordBatch.from_arrays([pa.array(grams[begins[n > 1]].view(np.int64)), pa.array(n[n > 1])], names=["gram", "n"])

    counted = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "gram").limit(FREQUENT)
    bits = np.zeros(FILTER_BITS, bool)
    bits[[r[0] for r in top.select(F.pmod("gram", F.lit(FILTER_BITS))).collect()]] = True
    return bits


def prefix_rows(texts: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """A row per document (gram null; its set as ``node``, and its size), and one per set and prefix gram."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.uint64)
            for first, n, grams, row in gram_sets(batch.column("text"), words):
                sizes = np.bincount(row, minlength=n)
                ends = np.cumsum(sizes)
                total = np.r_[np.uint64(0), np.cumsum(mix64(grams ^ np.uint64(0x5BD1E995)))]
                nodes = mix64(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))
                own = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays(
                    [own.column("id"), own.column("tag"), pa.array(nodes.view(np.int64)), pa.array(sizes), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32())],
                    names=["id", "tag", "node", "size", "gram", "place"],
                )
                last = shared.value[(grams & np.uint64(FILTER_BITS - 1)).view(np.int64)]
                order = np.lexsort((grams, last, row))
                prefix = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1 + sizes // GRAMS_PER_SPARE, 0)
                fresh = np.zeros(n, bool)
                fresh[np.unique(nodes, return_index=True)[1]] = True
                fresh &= ~np.isin(nodes, seen)
                seen = np.r_[seen, nodes[fresh]]
                prefix[~fresh] = 0
                pick = order[concat_ranges(ends - sizes, prefix)]
                owner = row[pick]
                place = concat_ranges(np.zeros(n, np.int64), prefix).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(pick), pa.int64()), pa.nulls(len(pick), pa.int64()), pa.array(nodes[owner].view(np.int64)), pa.array(sizes[owner]), pa.array(grams[pick].view(np.int64)), pa.array(place)],
                    names=["id", "tag", "node", "size", "gram", "place"],
                )

    return texts.mapInArrow(cut, "id long, tag long, node long, size long, gram long, place int")


def split_rows(batches: Iterator[pa.RecordBatch], percent: int = 0) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram and node: the documents' own, and one for each set of the grams that several sets have.

    With ``percent``, rows are sorted by gram, size and node, and only sets with at least
    that share of each other's size count: a set that has such a partner has one beside it.
    """
    last = None  # the row before the batch and whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last[0], batch]).combine_chunks().to_batches()[0]
        own = batch.column("gram").is_null().to_numpy(zero_copy_only=False)
        grams, nodes = batch.column("gram").fill_null(0).to_numpy(), batch.column("node").to_numpy()
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1]) | own[1:] | own[:-1]
        batch, own, grams = batch.filter(pa.array(new)), own[new], grams[new]
        same = np.zeros(len(grams) + 1, bool)
        same[1:-1] = (grams[1:] == grams[:-1]) & ~own[1:] & ~own[:-1]
        if percent:
            sizes = batch.column("size").to_numpy()
            same[1:-1] &= 100 * sizes[:-1] >= percent * sizes[1:]
        keep = own | same[:-1] | same[1:]
        if last is not None and last[1]:
            keep[0] = False
        given = bool(keep[-1]) or last is not None and last[1] and len(keep) == 1
        yield batch.filter(pa.array(keep))
        last = (batch.slice(len(grams) - 1), given)


def met_often(shared: DataFrame, percent: int) -> DataFrame:
    """Rows of the sets that share as many prefix grams as they must with any similar one.

    That has at least ``percent`` of their size, so its prefix has that many spare grams.
    """
    needed = 1 + F.floor(F.ceil(percent * F.col("size") / 100) / GRAMS_PER_SPARE)
    often = shared.groupBy("node", "size").agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    return shared.join(often.select("node"), "node", "left_semi")


def pack_grams(grams: np.ndarray) -> bytes:
    """The first bytes of each hash, in an order of bytes that sorts like the numbers."""
    return grams.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].tobytes()


def unpack_grams(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // GRAM_BYTES, 8), np.uint8)
    whole[:, :GRAM_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, GRAM_BYTES)
    return whole.view(">u8").ravel().astype(np.uint64)


def compare_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by hub, part, role and grams: the hub's own set first, then its partners'.

    The sorted partners are the leaves of a prefix tree from left to right. Of the
    path to the last leaf, ``hits`` has the overlap with the hub at every depth
    that was counted.
    """
    own = path = np.zeros(0, np.uint64)
    hits, known = np.zeros(1, np.int64), 0
    for batch in batches:
        links = []
        for hub, node, data in zip(*(batch.column(c).to_pylist() for c in ("hub", "node", "grams"))):
            grams = unpack_grams(data)
            if hub == node:
                own, path, known = grams, grams[:0], 0
                continue
            shorter = min(len(path), len(grams), known)
            fork = np.flatnonzero(path[:shorter] != grams[:shorter])
            depth = int(fork[0]) if len(fork) else shorter
            needed = -(-percent * (len(own) + len(grams)) // (100 + percent))
            if len(hits) <= len(grams):
                hits = np.r_[hits, np.zeros(len(grams), np.int64)]
            step = 32
            while depth < len(grams) and hits[depth] + len(grams) - depth >= needed:
                more = grams[depth : depth + step]
                at = np.minimum(np.searchsorted(own, more), len(own) - 1)
                hits[depth + 1 : depth + 1 + len(more)] = hits[depth] + np.cumsum(own[at] == more)
                depth += len(more)
                step *= 2
            path, known = grams, depth
            if depth == len(grams) and hits[depth] >= needed:
                links.append((hub, node))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def similar_parity(a: str, b: str, percent: int) -> Column:
    """Whether the parity bits of two sets differ in no more places than similar sets can."""
    differ = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in PARITY)
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (100 + percent) * (sizes - differ) >= 2 * percent * sizes


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, node) that are similar enough. Only sets whose parity bits allow it are fetched."""
    bits = sets.select("node", "size", *PARITY)
    pairs = pairs.join(bits.alias("h"), F.col("hub") == F.col("h.node")).join(bits.alias("n"), pairs["node"] == F.col("n.node"))
    pairs = saved(pairs.where(similar_parity("n", "h", percent)).select("hub", "n.node"), "gram-pairs")
    hubs = pairs.groupBy("hub").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    partners = pairs.join(hubs, "hub").select("hub", part, F.lit(1).alias("role"), "node")
    own = hubs.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role"), F.col("hub").alias("node"))
    rows = own.union(partners)
    rows = rows.join(probably_in(sets.select("node", "grams"), rows, ["node"]), "node").select("hub", "part", "role", "node", "grams")
    links = saved(
        rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "role", "grams").mapInArrow(lambda it: compare_sets(it, percent), "a long, b long"),
        "gram-links",
    )
    forget(pairs)
    return links


def set_table(texts: DataFrame, words: int) -> DataFrame:
    """Each node's size and parity bits, and its grams in ascending order, as bytes that sort the same way.

    Repeated rows of ``texts`` stand in one partition, where all but one are left out.
    """
    width = 64 * len(PARITY)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            nodes, at = np.unique(batch.column("node").to_numpy(), return_index=True)
            fresh = ~np.isin(nodes, seen)
            seen = np.r_[seen, nodes[fresh]]
            batch = batch.take(pa.array(np.sort(at[fresh])))
            for first, n, grams, row in gram_sets(batch.column("text"), words):
                sizes = np.bincount(row, minlength=n)
                ends = np.r_[0, np.cumsum(sizes)].astype(np.int32) * GRAM_BYTES
                data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(pack_grams(grams))])
                fallen = np.bincount(row * width + (mix64(grams) % np.uint64(width)).view(np.int64), minlength=n * width)
                parity = np.packbits((fallen & 1).astype(bool)).view(np.int64).reshape(n, -1)
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, n), pa.array(sizes), data, *map(pa.array, parity.T.copy())], names=["node", "size", "grams", *PARITY])

    return texts.select("node", "text").mapInArrow(pack, f"node long, size long, grams binary, {', '.join(f'{c} long' for c in PARITY)}")


def central() -> Column:
    """Orders the sets that share a gram by how few rarer grams they have, for their size.

    Copies of one text have only those of their own changes, so the first is the one
    that most others are similar to.
    """
    return F.floor(F.col("place") / F.col("size") * (1 << 20))


def still_apart(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of grams that sets of different components share, with their component."""
    rows = shared.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = rows.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("gram")
    return rows.join(mixed, "gram")


def joined_components(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """The components of ``labels``, if there are any yet, joined by new links."""
    return connected_components(links if labels is None else labels.toDF("a", "b").union(links))


def pairs_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (hub, node) of sets in different components. A set without a label is its own."""
    for c in ("hub", "node"):
        pairs = pairs.join(labels.toDF(c, f"{c}_label"), c, "left")
    return pairs.where(F.coalesce("hub_label", "hub") != F.coalesce("node_label", "node")).select("hub", "node")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = GRAM_WORDS, percent: int = 75) -> DataFrame:
    """Per row of ``docs``: id, tag, n_grams and component, the smallest id that links lead to.

    Two documents are linked if their sets of ``words``-grams have a Jaccard
    similarity of ``percent`` or more. Null and empty texts have no grams and stand
    alone; equal texts are linked; null ids come last.
    """
    texts = docs.select(id_order(id_col).alias("id"), text_tag(text_col).alias("tag"), F.col(text_col).alias("text"))
    rows = prefix_rows(texts, frequent_grams(texts, words), words, percent)
    whole = F.when(F.col("gram").isNull(), F.col("node")).otherwise(F.col("gram"))
    held = rows.repartition(whole).sortWithinPartitions("gram", "size", "node")
    grams = saved(held.mapInArrow(lambda it: split_rows(it, percent), "id long, tag long, node long, size long, gram long, place int"), "grams")
    own = grams.where("gram is null")
    shared = saved(met_often(grams.where("gram is not null").select("gram", "node", "size", "place"), percent), "gram-shared")

    first = own.groupBy("node").agg(F.min(F.struct("id", "tag")).alias("at")).join(shared.select("node").distinct(), "node").select("at.*", "node")
    first = saved(first, "gram-owners")
    sets = saved(set_table(probably_in(texts, first, ["id", "tag"]).join(first.hint("shuffle_hash"), ["id", "tag"]), words), "gram-sets")
    forget(first)

    spare = F.floor(F.least("n.size", "h.size") / GRAMS_PER_SPARE)

    def may_link(before: Column | int = 0) -> Column:
        """Whether the grams from this one on, and so many shared ones before it, can be overlap enough."""
        rest = F.least(F.col("n.size") - F.col("n.place"), F.col("h.size") - F.col("h.place"))
        return (100 + percent) * (rest + before) >= percent * (F.col("n.size") + F.col("h.size"))

    # few partners each: every gram offers sets of its most common component, by chance, and a set takes those it meets most often
    some = shared.where((F.col("size") <= SMALL_SET) | (F.pmod("gram", F.lit(STAR_SHARE)) == 0))
    apart, labels, tested, written = some.withColumn("label", F.col("node")), None, None, []
    for turn in range(STAR_ROUNDS):
        orders = [central(), *(F.xxhash64("node", F.lit(turn), F.lit(k)) for k in range(1, STAR_HUBS))]
        chosen = [F.min(F.struct(order.alias("order"), "node", "size", "place", "label")) for order in orders]
        if labels is None:  # no components yet
            hubs = apart.groupBy("gram").agg(F.array(*chosen).alias("hubs"))
        else:
            common = apart.groupBy("gram", "label").agg(F.count("*").alias("n"), F.array(*chosen).alias("hubs"))
            hubs = common.groupBy("gram").agg(F.max_by("hubs", F.struct("n", F.xxhash64("label", F.lit(turn)))).alias("hubs"))
        hubs = hubs.select("gram", F.posexplode("hubs").alias("choice", "h")).select("gram", "choice", "h.*")
        met = apart.alias("n").join(hubs.alias("h"), "gram").where(may_link() & (F.col("n.label") != F.col("h.label")))
        met = met.groupBy(F.col("h.node").alias("hub"), F.col("n.node").alias("node"), "choice").agg(F.count("*").alias("n"), F.max(spare).alias("spare"))
        met = met.where(F.col("n") > STAR_LEAST * F.col("spare"))
        met = met if tested is None else met.join(tested, ["hub", "node"], "left_anti")
        pairs = saved(met.groupBy("node", "choice").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub")).select("hub", "node").distinct(), "gram-pairs")
        found = linked_pairs(pairs, sets, percent)
        tested = pairs if tested is None else tested.union(pairs)
        labels = joined_components(labels, found)
        if turn < STAR_ROUNDS - 1:
            rest = still_apart(some, labels)
        else:
            rest = still_apart(shared, labels).join(sets.select("node", *PARITY), "node")
        written += [pairs, found]
        rest = saved(rest, "gram-rest")
        if turn:
            forget(apart)
        apart = rest

    before = F.floor(spare / SPARE_SHARE)
    rest = apart.alias("n").join(apart.alias("h"), "gram").where((F.col("n.node") > F.col("h.node")) & (F.col("n.label") != F.col("h.label")) & may_link(before) & similar_parity("n", "h", percent))
    rest = rest.groupBy(F.col("h.node").alias("hub"), F.col("n.node").alias("node")).agg(F.count("*").alias("n"), F.max(before).alias("before"))
    rest = rest.where("n > before").select("hub", "node").join(tested, ["hub", "node"], "left_anti")
    turn = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("hub", "node"), "hub"))
    pairs = saved(rest.withColumn("turn", turn), "gram-pairs")
    forget(apart)
    first = linked_pairs(pairs.where(F.col("turn") <= FIRST_PARTNERS), sets, percent)
    labels = joined_components(labels, first)
    found = linked_pairs(pairs_apart(pairs.where(F.col("turn") > FIRST_PARTNERS), labels), sets, percent)
    labels = joined_components(labels, found)
    forget(sets, pairs, *written, first, found)

    grouped = own.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = grouped.where("size > 0").groupBy("label").agg(F.min("id").alias("least"))
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id"))
    groups = saved(grouped.join(least, "label", "left").select("id", "tag", F.col("size").alias("n_grams"), component.alias("component")), "gram-groups")
    forget(grams, shared)
    return groups


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of near duplicates for every document."""
    groups = similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select(F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.nullif("component", F.lit(LAST_ID)).alias("component_id"))
