"""Allow and block lists for URLs, matched through a trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.tables import table

# A rule list is copied to every executor, so its length is checked: a million
# rules take a few hundred MB as a trie.
MAX_RULES = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
           coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), ruled AS (
    SELECT *, CASE
        WHEN (host = 'example.org' OR host LIKE '%.example.org') AND starts_with(path, '/en/1') THEN 'example.org/en/1'
        WHEN (host = 'example.org' OR host LIKE '%.example.org') AND starts_with(path, '/es/') THEN 'example.org/es/'
        WHEN (host = 'org' OR host LIKE '%.org') AND starts_with(path, '/') THEN 'org/'
        WHEN (host = 'com' OR host LIKE '%.com') AND starts_with(path, '/fr/') THEN 'com/fr/'
        WHEN (host = 'com' OR host LIKE '%.com') AND starts_with(path, '/de/') THEN 'com/de/'
    END AS rule
    FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.org/en/1', 'example.org/es/', 'com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""


class _Node:
    """A step in the trie: ``next`` by label or segment; ``ends`` maps what the next segment must start with to a rule.

    ``longest`` is the length of the longest of those beginnings, so a lookup takes the same time however many there are.
    """

    __slots__ = ("ends", "longest", "next", "paths", "whole")

    def __init__(self) -> None:
        self.next: dict[str, _Node] = {}
        self.ends: dict[str, Rule] = {}
        self.longest = -1
        self.paths: _Node | None = None
        self.whole: Rule | None = None


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    Of all rules that fit a URL the longest wins, counted over host and path
    together; at equal length the one with the longer host.  Of two rules for
    the same host and path the later one counts.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")) if rule.host else ():
                node = node.next.setdefault(label, _Node())
            if not rule.path:
                node.whole = rule
                continue
            if node.paths is None:
                node.paths = _Node()
            node = node.paths
            *segments, last = rule.path.removeprefix("/").split("/")
            for segment in segments:
                node = node.next.setdefault(segment, _Node())
            node.ends[last] = rule
            node.longest = max(node.longest, len(last))

    def find(self, host: str, path: str) -> Rule | None:
        found: list[Rule] = []
        segments = path.split("/")[1:]
        node: _Node | None = self.root
        labels = iter(reversed(host.split(".")))
        while node is not None:
            if node.whole is not None:
                found.append(node.whole)
            if node.paths is not None and path.startswith("/"):
                found.extend(self._paths(node.paths, segments))
            label = next(labels, None)
            node = node.next.get(label) if label is not None else None
        return max(found, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)

    @staticmethod
    def _paths(node: _Node | None, segments: list[str]) -> Iterator[Rule]:
        for segment in segments:
            for length in range(min(node.longest, len(segment)) + 1):
                if (rule := node.ends.get(segment[:length])) is not None:
                    yield rule
            # A further step needs the slash that ends this segment: the next turn of the loop.
            node = node.next.get(segment)
            if node is None:
                return


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", id_col: str = "page_id", default: str = "allow"
) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's URL.

    A URL that no rule fits gets the ``default`` verdict and no rule; so do a
    missing URL and one without ``://``, whose host and path are empty.  Every
    input row gives one row, repeated ones too.  The trie goes to the
    executors once; a list of over ``MAX_RULES`` rules is an error.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are copied to every executor")
    shared = pages.sparkSession.sparkContext.broadcast([tuple(r) for r in rules])

    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = RuleTrie(Rule(*r) for r in shared.value)
        for hosts, paths in batches:
            found = [trie.find(h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {
                    "rule": pd.Series([r and r.host + r.path for r in found], dtype=object),
                    "verdict": pd.Series([r.verdict if r else default for r in found], dtype=object),
                }
            )

    judged = F.pandas_udf(verdicts, "rule string, verdict string")
    parts = pages.select(
        F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    )
    return parts.withColumn("found", judged("host", "path")).select("page_id", "host", "path", "found.rule", "found.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``SITE_RULES`` on every page of the folder."""
    return judge_urls(table(spark, folder, "pages"), SITE_RULES)
