"""Tests for URL filtering: indexed rule lookups must match a full scan of the rules."""

import re

from hypothesis import given
from hypothesis import strategies as st

from martsync.llm.queries import URL_VERDICTS_SQL, url_verdicts
from martsync.llm.url_filter import Rule, RuleIndex, classify_urls
from tests.llm.support import (
    SCHEMAS,
    run_corpus_sql,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, values

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "http://WWW.Example.ORG/es/1?x=/en/#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    (
        "http://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
    ("http://example.net/a.com/de/", "example.net", "/a.com/de/", None, "allow"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    (
        "http://casino-win.example.com/fr/",
        "casino-win.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    (
        "http://casino-win.example.com/en/",
        "casino-win.example.com",
        "/en/",
        None,
        "block",
    ),
    (
        "http://occasinos.example.com/casino/",
        "occasinos.example.com",
        "/casino/",
        None,
        "allow",
    ),
]


def matches_pattern(pattern: str, host: str, path: str) -> bool:
    rule_host, slash, rule_path = pattern.partition("/")
    host_regex, path_regex = (
        re.escape(part).replace(r"\*", ".*").replace(r"\^", r"(?!(?<=\w)\w)")
        for part in (rule_host, rule_path)
    )
    return bool(
        re.fullmatch(rf"(.*\.)?{host_regex}", host)
        and re.match(slash + path_regex, path)
    )


@given(
    st.lists(st.text("ab./*^", max_size=6), max_size=12),
    st.text("ab.", max_size=5),
    st.text("ab./", max_size=5),
)
def test_index_lookup_matches_full_scan(patterns, host, path):
    rules, path = (
        sorted({Rule("block", pattern) for pattern in patterns}, key=Rule.precedence),
        path and f"/{path[1:]}",
    )
    expected = next(
        (
            i
            for i, rule in enumerate(rules)
            if matches_pattern(rule.pattern, host, path)
        ),
        None,
    )
    assert RuleIndex(rules, {}).best(host + path) == expected


def test_index_selects_candidates_by_rare_tokens():
    rules = [Rule("block", f"site{i}.example.com/ads/") for i in range(5_000)]
    index = RuleIndex(rules, {"example": 90, "com": 99, "ads": 9, "site7": 1})
    assert index.candidates("www.site7.example.com/ads/1") == [7]
    assert index.candidates("www.example.com/ads/1") == []


def test_wildcards_do_not_backtrack_on_long_url():
    assert (
        RuleIndex([Rule("block", "*a*a*b/*a*a*a*b")], {}).best(
            "a" * 50_000 + "b/" + "a" * 50_000
        )
        is None
    )


def test_url_verdicts_match_expected_cases(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=[(page_id, case[0], None) for page_id, case in enumerate(CASES)]
    )
    result_df = url_verdicts(spark, corpus_dir)
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(CASES)]
    assert values(result_df, "page_id", "host", "path", "rule", "verdict") == expected
    assert_same_table(result_df.toArrow(), run_corpus_sql(URL_VERDICTS_SQL, corpus_dir))


def test_url_verdicts_match_sql_on_sample_data(spark, samples):
    corpus_dir = str(samples / "sf0.01")
    assert_same_table(
        url_verdicts(spark, corpus_dir).toArrow(),
        run_corpus_sql(URL_VERDICTS_SQL, corpus_dir),
    )


def test_handles_ties_duplicates_column_conflicts_and_multiple_indexes(spark):
    rows = [
        (1, "x://a.b/c", None),
        (1, "x://a.b/c", None),
        (None, "x://z.b/" + "p" * 10**6, None),
        (3, "x://q/", None),
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, SCHEMAS["pages"]), "host rule verdict token"
    )
    rules = [Rule("allow", "a.b/"), Rule("block", "a.b/"), Rule("allow", "b/")]
    expected = [
        (None, "b/", "allow"),
        (1, "a.b/", "block"),
        (1, "a.b/", "block"),
        (3, None, "block"),
    ]
    for index_bytes in (1, 1000):
        assert (
            values(
                classify_urls(pages_df, rules, "block", index_bytes),
                "page_id",
                "rule",
                "verdict",
            )
            == expected
        )
    assert values(classify_urls(pages_df, []), "verdict") == ["allow"] * 4
