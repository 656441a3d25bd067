"""Allow and block lists for web addresses.

Rules are pairs of host and path prefix. They are kept in tries: host labels from
the right, then path segments. A rule fits its host and every subdomain when the
address's path starts with the rule's path. The longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Rules per broadcast trie; a longer list is split over several tries, so no broadcast grows with it.
RULES_PER_TRIE = 500_000

_TO_LOWER = {c: c + 32 for c in range(65, 91)}


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


#: The general web crawl's list: .org is open but for some languages, French .com pages are open, German ones aren't.
CRAWL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null or an address without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_TO_LOWER), slash + path


class RuleTrie:
    """Longest-match lookup over reversed host labels, then path segments."""

    def __init__(self, rules: Sequence[Rule]):
        self.root: dict = {}
        self.longest_end = max((len(rule.path.rpartition("/")[2]) for rule in rules), default=0)
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.translate(_TO_LOWER).split(".")):
                node = node.setdefault(label, {})
            *whole, last = rule.path.split("/")
            node = node.setdefault(None, {})  # no label is None: here the path begins
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {})  # how the last segment may begin
            if ends.get(last) != BLOCK:  # of two equal rules, block wins
                ends[last] = rule.verdict

    def match(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """Length of the longest fitting rule, its host's length, the rule as text and its verdict.

        Of two equally long rules the one with the longer host wins.
        """
        best, node, labels = None, self.root, host.split(".")
        segments = path.split("/")
        for depth in range(1, len(labels) + 1):
            node = node.get(labels[-depth])
            if node is None:
                break
            step, fits = node.get(None), ".".join(labels[-depth:])
            for k, segment in enumerate(segments):
                if step is None:
                    break
                ends = step.get(None, {})
                for size in range(min(len(segment), self.longest_end), -1, -1) if ends else ():
                    if segment[:size] in ends:
                        text = fits + "/".join([*segments[:k], segment[:size]])
                        best = max(best or (-1,), (len(text), len(fits), text, ends[segment[:size]]))
                        break
                step = step.get(segment)
        return best


def filter_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[Rule], url: str = "url",
                otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where none fits) and ``verdict`` to every row.

    All rows stay, repeated ones too. A null address has an empty host and path, fits no rule
    and gets ``otherwise``. Columns of those four names are replaced.
    """
    schema = "size int, host_size int, rule string, verdict string, host string, path string"

    def judge(some_rules: Sequence[Rule]):
        shared = spark.sparkContext.broadcast(RuleTrie(some_rules))

        @F.pandas_udf(schema)
        def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            trie = shared.value
            for urls in batches:
                rows = []
                for address in urls:
                    host, path = split_url(address)
                    rows.append((*(trie.match(host, path) or (-1, -1, None, otherwise)), host, path))
                yield pd.DataFrame(rows, columns=["size", "host_size", "rule", "verdict", "host", "path"])

        return judged(F.col(url).cast("string"))

    # The largest struct is the longest match over all tries.
    found = F.array_max(F.array(*(judge(rules[i:i + RULES_PER_TRIE])
                                  for i in range(0, max(len(rules), 1), RULES_PER_TRIE))))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return (pages.select(*(F.col(f"`{c}`") for c in kept), found.alias("_found"))
            .select(*(F.col(f"`{c}`") for c in kept),
                    *(F.col(f"_found.{c}").alias(c) for c in ("host", "path", "rule", "verdict"))))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every page address."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(spark, pages, CRAWL_RULES).drop("url")
