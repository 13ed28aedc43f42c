"""Allow or block URLs by host and path rules, the longest matching rule first.

The rules form one trie over reversed host labels and then path segments, so a
URL is judged by a single walk from its top-level domain downwards, however
many rules there are.  The trie is sent to every task while it is small
enough; longer rule lists stay distributed and are joined to the distinct URLs.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Rules in a trie that goes to every task: about 60 MB in each worker.
TRIE_RULES = 200_000

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict on a host, its subdomains and all their paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class _Node:
    """One host label or whole path segment below its parent."""

    __slots__ = ("labels", "segments", "starts")

    def __init__(self):
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        # Rules that end here, by the start of a segment that they still ask for.
        self.starts: dict[str, Rule] = {}

    def longest_start(self, text: str) -> Rule | None:
        """The rule that asks for the longest start of ``text``."""
        if len(self.starts) > len(text):
            found = (self.starts.get(text[:n]) for n in range(len(text), -1, -1))
            return next((rule for rule in found if rule), None)
        fitting = [start for start in self.starts if text.startswith(start)]
        return self.starts[max(fitting, key=len)] if fitting else None


class RuleTrie:
    """Finds the longest of many rules that fits a URL.

    More host labels beat fewer, then a longer path beats a shorter one.  Of
    rules for the same host and path, a block beats an allow.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.labels.setdefault(label, _Node())
            *folders, start = rule.path.split("/")
            for segment in folders:
                node = node.segments.setdefault(segment, _Node())
            held = node.starts.get(start)
            if held is None or held.verdict != BLOCK:
                node.starts[start] = rule

    def match(self, host: str, path: str) -> Rule | None:
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                best = node.longest_start(segment) or best
                node = node.segments.get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased in A-Z."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


_FOUND = StructType([StructField("rule", StringType()), StructField("verdict", StringType())])


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = ALLOW, url_col: str = "url",
               trie_rules: int = TRIE_RULES) -> DataFrame:
    """Each row of ``pages`` with a ``judged`` struct: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest fitting rule's host and path, and missing where no
    rule fits; then ``default`` is the verdict.  A missing URL or one without
    ``://`` has an empty host and path, which no rule fits.  All rows stay,
    repeated ones and an empty table included; a column named ``judged`` is
    replaced and other columns are unchanged.
    """
    rules = [Rule(*rule) for rule in rules]
    for rule in rules:
        if not rule.host or rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule needs a host and the verdict allow or block: {rule}")
    names = [F.col(c) for c in pages.columns if c != "judged"]
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    rows = pages.select(*names, F.struct(host.alias("host"), path.alias("path")).alias("judged"))
    if len(rules) > trie_rules:
        rows = rows.join(_matches_by_join(rows.select("judged"), rules), "judged", "left")
    else:
        rows = rows.withColumn("__match", _match_by_trie(rows, rules)("judged.host", "judged.path"))
    return rows.select(*names, F.struct("judged.host", "judged.path", "__match.rule", F.coalesce(
        "__match.verdict", F.lit(default)).alias("verdict")).alias("judged"))


@lru_cache(maxsize=1)
def _trie_of(rules: Broadcast) -> RuleTrie:
    """The trie of a broadcast rule list, built once per worker."""
    return RuleTrie(rules.value)


def _match_by_trie(pages: DataFrame, rules: list[Rule]):
    sent = pages.sparkSession.sparkContext.broadcast(rules)

    @F.arrow_udf(_FOUND)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie = _trie_of(sent)
        found = [trie.match(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r and r.name for r in found], pa.string()),
                                           pa.array([r and r.verdict for r in found], pa.string())],
                                          ["rule", "verdict"])
    return match


def _matches_by_join(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """The longest rule of each distinct ``judged`` that any rule fits, as ``__match``.

    Every URL asks for its host's suffixes, each with the folders of its path
    down to the depth of the deepest rule; what follows the last folder is compared then.
    """
    spark = urls.sparkSession
    listed = spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")
    deepest = max(rule.path.count("/") for rule in rules)

    def folder(path: Column, depth: Column) -> Column:
        return F.call_function("substring_index", path, F.lit("/"), depth)

    listed = listed.withColumn("depth", F.size(F.split("rule_path", "/")) - 1)
    listed = listed.withColumn("folder", folder(F.col("rule_path"), F.col("depth")))
    keys = urls.distinct().select("judged", "judged.*")
    labels = F.size(F.split("host", r"\."))
    depths = F.least(F.size(F.split("path", "/")) - 1, F.lit(deepest))
    asked = (keys.withColumn("labels", F.explode(F.sequence(F.lit(1), labels)))
             .withColumn("depth", F.explode(F.sequence(F.lit(0), depths)))
             .withColumn("rule_host", F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("labels")))
             .withColumn("folder", folder(F.col("path"), F.col("depth"))))
    rank = F.struct("labels", F.length("rule_path"), F.col("verdict") == BLOCK)
    match = F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    return (asked.join(listed, ["rule_host", "depth", "folder"])
            .where(F.startswith("path", "rule_path"))
            .groupBy("judged").agg(F.max_by(match, rank).alias("__match")))
