"""Allow and block pages by rules on host and path.

A rule such as ``example.org/es/`` names a host, which stands for its subdomains
too, and the beginning of a path. The rules form a trie over the host's labels
from the last to the first, with a second trie over the path's segments at each
host. A url walks both once, whatever the number of rules, and the longest rule
that it meets decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table

#: The trie goes to every executor, so the number of rules has a bound (some 300 bytes each).
MAX_RULES = 1_000_000

SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


class RuleTrie:
    """Nested dicts: labels under ``hosts``, whole segments under ``next``, and the
    verdicts of rules that end inside a segment under ``ends``."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            *whole, rest = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault("next", {}).setdefault(segment, {})
            known = node.setdefault("ends", {}).get(rest)
            if known is None or verdict == "block":
                node["ends"][rest] = (len(rule), rule, verdict)

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict."""
        best = (-1, None, None)
        segments = path.split("/")
        node = self.root
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            at = node
            for segment in segments:
                for end, found in at.get("ends", {}).items():
                    if found[0] > best[0] and segment.startswith(end):
                        best = found
                at = at.get("next", {}).get(segment)
                if at is None:
                    break
        return None if best[1] is None else best[1:]


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path without query and fragment."""
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    rest = rest.split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` are (allow or block, rule) pairs; of a rule given both ways the block
    holds. A url that no rule fits gets ``default`` and a null rule. A url that is
    null or has no ``://`` has an empty host and path. Columns of ``pages`` with the
    result's names are replaced.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every executor")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = trie.value.longest
        for batch in batches:
            places = [host_and_path(u) for u in batch.column("_url").to_pylist()]
            found = [find(*p) or (None, default) for p in places]
            hosts, paths = zip(*places) if places else ((), ())
            names, verdicts = zip(*found) if found else ((), ())
            added = [pa.array(x, pa.string()) for x in (hosts, paths, names, verdicts)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + added, names=[*kept, "host", "path", "rule", "verdict"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept), "host string, path string, rule string, verdict string"])
    return pages.select(*kept, F.col(url_col).alias("_url")).mapInArrow(judge, schema)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page under the site rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
