"""Source mixing against a plain statement of the shares, on small built rows."""

import re
from collections import defaultdict

import pytest

from txnrisk.llm.mixing import document_mix, mix_sources


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    left, full = float(sum(sizes.values())), {}
    while True:
        rest = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in rest) if rest else 0
        over = [s for s in rest if level * weight[s] >= 3 * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in rest}
        for s in over:
            full[s] = 3.0 * sizes[s]
            left -= full[s]


def check(rows, docs):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for (_, source, text), r in zip(docs, rows):
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
        assert r.taken <= 3 * r.size
    targets = expected_targets(sizes)
    for (_, source, _), r in zip(docs, rows):
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= largest[source]


def test_targets_and_copies(spark):
    docs = [(i, ("big", "small", "ö", None, "z")[0 if i % 3 else i % 5], "w " * (i % 17 + 1)) for i in range(400)]
    docs += [(1000, "tiny", "one two"), (1001, "empty", None), (1002, "empty", "  \n"), (1003, "long", "word x " * 5000), (None, "big", "a b"), (1000, "tiny", "one two")]
    df = spark.createDataFrame([(*d, "en") for d in docs], "doc_id long, source string, text string, size string")
    mixed = mix_sources(df)
    def rows():
        out = {}
        for r in mixed.collect():
            out.setdefault((r.doc_id, r.source, r.text), r)
        return out
    first, again = rows(), rows()
    assert first == again
    from pyspark.sql import Row
    check([Row(size=r.mix_size, taken=r.mix_size * r.mix_copies, source_size=r.mix_source_size, target=r.mix_target) for r in (first[d] for d in docs)], docs)


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def test_table(spark, sf_small):
    docs = {r.doc_id: (r.doc_id, r.source, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = document_mix(spark, sf_small).collect()
    assert len(rows) == len(docs)
    check(rows, [docs[r.doc_id] for r in rows])


def test_null_ids_are_drawn_apart(spark):
    docs = spark.createDataFrame([(None, f"text {k}", "a") for k in range(400)] + [(k, "long text " * 40, "b") for k in range(50)], "doc_id long, text string, source string")
    rows = mix_sources(docs).where("source = 'a'").collect()
    assert abs(sum(r.mix_size * r.mix_copies for r in rows) - rows[0].mix_target) <= 2
