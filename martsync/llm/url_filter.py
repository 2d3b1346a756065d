"""Allow and block URLs using pattern rules indexed by their rarest literal token.

Each rule is indexed under one token that every matching URL must contain: the least frequent one among
the input URLs. A URL's tokens then look up a few candidate rules, and only their regular expressions
are compiled and evaluated. The time per URL is therefore nearly independent of the number of rules.
"""

from __future__ import annotations

import functools
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.llm.expressions import sanitize_text
from martsync.llm.workers import make_arrow_udf

Verdict = Literal["allow", "block"]

TOKEN_PATTERN = re.compile(r"[A-Za-z0-9]+")
TOKEN_BOUNDARY_PATTERN = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
CATCH_ALL_TOKEN = ""
INDEX_BYTES = 8 * 2**20


class Rule(NamedTuple):
    """A URL rule whose ``pattern`` is a lowercase host, followed by an optional path from the first slash.

    It matches that host and its subdomains if the rule's path is a prefix of the URL's. ``*`` matches
    any characters within the host or within the path, and ``^`` matches any position not inside a
    token (a run of letters and digits). Among matching rules, the highest ``priority`` takes
    precedence. Ties are broken by longest pattern, then block over allow, then alphabetical order.
    """

    verdict: Verdict
    pattern: str
    priority: int = 0

    def precedence(self) -> tuple:
        return -self.priority, -len(self.pattern), self.verdict != "block", self.pattern

    def tokens(self) -> set[str]:
        """Return the complete tokens that every matching URL must contain.

        Tokens next to a wildcard or at the end of a path prefix are excluded because they may be partial.
        """
        padded = f".{self.pattern}{'*' if '/' in self.pattern else '/'}"
        return {
            m[0]
            for m in TOKEN_PATTERN.finditer(padded)
            if "*" not in (padded[m.start() - 1], padded[m.end()])
        }


class RuleIndex:
    """Inverted index from token to rules. ``rules`` must be in precedence order; ``url_counts`` counts URLs by token."""

    def __init__(self, rules: list[Rule], url_counts: Mapping[str, int]) -> None:
        self.rules = rules
        self._filed: dict[str, list[int]] = defaultdict(list)
        rule_counts = Counter(token for rule in rules for token in rule.tokens())
        for rule_idx, rule in enumerate(rules):
            rarest = min(
                rule.tokens(),
                key=lambda t: (url_counts.get(t, 0), rule_counts[t], t),
                default=CATCH_ALL_TOKEN,
            )
            self._filed[rarest].append(rule_idx)

    def candidates(self, host_path: str) -> list[int]:
        tokens = {CATCH_ALL_TOKEN, *TOKEN_PATTERN.findall(host_path)}
        return sorted(
            rule_idx for token in tokens for rule_idx in self._filed.get(token, ())
        )

    def best(self, host_path: str) -> int | None:
        """Return the index of the first rule that matches the concatenated host and path, or None."""
        return next(
            (
                i
                for i in self.candidates(host_path)
                if _compile_rule_pattern(self.rules[i].pattern).match(host_path)
            ),
            None,
        )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return F.translate(
        F.regexp_extract(sanitize_text(url), URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?``, ``#`` or the end; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(sanitize_text(url), URL_PARTS_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: Verdict = "allow",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``priority``, and the ``verdict``.

    If no rule matches, rule and priority are null and the verdict is ``default``. A null or
    malformed URL is treated as an empty host and path. Rows are classified independently and without
    truncation, so duplicates are preserved and empty input gives an empty result. Existing columns
    with these names are overwritten. Pages are not shuffled: the rules are broadcast, split into
    indexes of about ``index_bytes`` of patterns each.
    """
    host_path = F.concat(url_host("url"), url_path("url"))
    shards = _split(sorted(set(rules), key=Rule.precedence), index_bytes)
    best_rule = F.coalesce(
        *(_match_best_rule(pages, host_path, shard) for shard in shards)
    )
    return pages.withColumns(
        {
            "host": url_host("url"),
            "path": url_path("url"),
            "rule": best_rule["pattern"],
            "priority": best_rule["priority"],
            "verdict": F.coalesce(best_rule["verdict"], F.lit(default)),
        }
    )


def _split(rules: list[Rule], index_bytes: int) -> list[list[Rule]]:
    shards, shard_size = [[]], 0
    for rule in rules:
        if shard_size >= index_bytes:
            shards.append([])
            shard_size = 0
        shards[-1].append(rule)
        shard_size += len(rule.pattern)
    return shards


def _match_best_rule(pages: DataFrame, host_path: Column, rules: list[Rule]) -> Column:
    spark = pages.sparkSession
    rule_tokens = pa.table(
        {
            "token": pa.array(
                sorted({token for rule in rules for token in rule.tokens()}),
                pa.string(),
            )
        }
    )
    url_tokens = F.explode(
        F.array_distinct(
            F.regexp_extract_all(host_path, F.lit(TOKEN_PATTERN.pattern), 0)
        )
    )
    matched_tokens = pages.select(url_tokens.alias("token")).join(
        F.broadcast(spark.createDataFrame(rule_tokens)), "token", "left_semi"
    )
    broadcast_index = spark.sparkContext.broadcast(
        RuleIndex(rules, dict(matched_tokens.groupBy("token").count().collect()))
    )
    rule_type = pa.struct(
        {"verdict": pa.string(), "pattern": pa.string(), "priority": pa.int32()}
    )

    def find_best_rule(host_paths: pa.Array) -> pa.Array:
        index = broadcast_index.value
        rule_indices = map(index.best, host_paths.to_pylist())
        return pa.array(
            [
                None if rule_idx is None else index.rules[rule_idx]
                for rule_idx in rule_indices
            ],
            rule_type,
        )

    return make_arrow_udf(
        find_best_rule, "struct<verdict: string, pattern: string, priority: int>"
    )(host_path)


@functools.lru_cache(maxsize=2**14)
def _compile_rule_pattern(pattern: str) -> re.Pattern:
    host, slash, path = pattern.partition("/")
    subdomains = "" if host.startswith("*") else r"(?:[^/]*\.)?"
    return re.compile(
        rf"(?>{subdomains}{_wildcard_to_regex(host, '[^/]')}(?![^/])){_wildcard_to_regex(slash + path, '.')}",
        re.DOTALL,
    )


def _wildcard_to_regex(pattern: str, char_class: str) -> str:
    """Convert a wildcard pattern to a regex. Parts between wildcards use lazy atomic groups to limit backtracking."""
    first, *rest = (
        re.escape(part).replace(r"\^", TOKEN_BOUNDARY_PATTERN)
        for part in pattern.split("*")
    )
    fragments = [f"{char_class}*?{part}" for part in rest]
    return "".join(
        [first, *(f"(?>{fragment})" for fragment in fragments[:-1]), *fragments[-1:]]
    )
