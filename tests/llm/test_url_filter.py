"""Tests for the URL filter automaton against one regex per rule. All URLs are synthetic."""

import posixpath
import re
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_tuples
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, sort_rows
from tests.plans import get_executed_plan
from tillbook.llm import queries, queries_sql, url_filter
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Automaton,
    UrlRule,
    canonical,
    build_site_rules,
)

GLOB_TOKEN_REGEXES = {
    **{char: re.escape(char) for char in "ab./é\n\U0001f375"},
    "?": "[^/]",
    "*a": "[^/]*a",
    "*/": "[^/]*/",
    "**b": ".*b",
    "[a-c]": "[a-c]",
    "[!a]": "[^a/]",
    "[*]": r"\*",
    "[]x-]": r"[\]x-]",
}
GLOB_SUFFIX_REGEXES = {"": "", "*": "[^/]*", "**": ".*"}
globs = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TOKEN_REGEXES)), max_size=5),
    st.sampled_from(list(GLOB_SUFFIX_REGEXES)),
)

# url: (host, path, rule, verdict)
EXPECTED_BY_URL = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.com/en/1": ("", "", None, ALLOW),
    "x://com/": ("com", "/", "com/", ALLOW),
    "http://example.com?to=/en/": ("example.com", "", None, ALLOW),
    "http://EXAMPLE.com/en/1?a#b": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "http://É.www.example.com/en/": (
        "É.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://a.net/fr/\n#://b.com/": ("a.net", "/fr/\n", "net/fr/", BLOCK),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
    "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
    "http://a.org/x/setup.exe": ("a.org", "/x/setup.exe", None, BLOCK),
    "http://a.org/casino": ("a.org", "/casino", None, ALLOW),
    "http://192.0.2.1/": ("192.0.2.1", "/", None, BLOCK),
    "http://casino.example.org": ("casino.example.org", "", None, BLOCK),
    "http://casino.example.com/": ("casino.example.com", "/", "com/", ALLOW),
    "http://a.org/%6cogin/": ("a.org", "/%6cogin/", None, BLOCK),
    "http://a.org/%256cogin/": ("a.org", "/%256cogin/", None, ALLOW),
    "http://a.org/setup%2Eexe": ("a.org", "/setup%2Eexe", None, BLOCK),
    "http://a.org/cart/../news": ("a.org", "/cart/../news", None, ALLOW),
    "http://me@192.0.2.1:80/": ("me@192.0.2.1:80", "/", None, BLOCK),
    "http://poker@a.org/": ("poker@a.org", "/", None, ALLOW),
    "http://%43asino.org./": ("%43asino.org.", "/", None, BLOCK),
    f"http://a.org/{'x' * 100_000}/login/": (
        "a.org",
        f"/{'x' * 100_000}/login/",
        None,
        BLOCK,
    ),
}


def pages(spark, rows):
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(globs, max_size=60), st.lists(st.text("abc./é\n*]-\U0001f375", max_size=7))
)
def test_returns_first_matching_rule(rules, texts):
    patterns = ["".join(tokens) + suffix for tokens, suffix in rules]
    regexes = [
        "".join(map(GLOB_TOKEN_REGEXES.get, tokens)) + GLOB_SUFFIX_REGEXES[suffix]
        for tokens, suffix in rules
    ]
    expected = [
        next(
            (
                i
                for i, regex in enumerate(regexes)
                if re.fullmatch(regex, text, re.DOTALL)
            ),
            -1,
        )
        for text in texts
    ]
    automaton = Automaton.of(patterns)
    # Vary which texts are matched individually: none, only the longest few, or all.
    for min_words in (0, 4, 2**16):
        with patch.object(url_filter, "_FEWEST_WORDS", min_words):
            assert (
                automaton.first_matches(pa.array(texts, pa.string())).tolist()
                == expected
            )


def test_state_bits_carry_across_words_but_not_across_rules():
    hosts = [f"{'long-' * (i % 30)}{i}.test" for i in range(1500)]
    automaton = Automaton.of([f"*.{host}/**" for host in hosts])
    assert len(automaton.starts) > 1000
    texts = [*(f".www.{host}/" for host in hosts), f".{hosts[0]}.{hosts[1]}x/"]
    assert automaton.first_matches(pa.array(texts)).tolist() == [*range(len(hosts)), -1]
    assert Automaton.of(["a", "b"]).first_matches(pa.array(["ab", "aab"])).tolist() == [
        -1,
        -1,
    ]


def test_edge_case_url_verdicts_match_expected_values_and_reference_sql(
    spark, tmp_path
):
    pages(spark, enumerate(EXPECTED_BY_URL)).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert to_sorted_tuples(result_df) == [
        (page_id, *row) for page_id, row in enumerate(EXPECTED_BY_URL.values())
    ]
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        assert_same_rows(
            result_df, connection.sql(queries_sql.SITE_VERDICTS_SQL).to_arrow_table()
        )


@given(st.lists(st.sampled_from(["a", "b", "", ".", "..", "..."])))
def test_path_normalisation_matches_posix_normpath(segments):
    path = "/".join([*segments, "page"])
    assert canonical(f".a.test/{path}") == ".a.test" + posixpath.normpath(f"/./{path}")


@settings(deadline=None, max_examples=500)
@given(st.text("a1.:@%É", max_size=5), st.text("aZ41./%", max_size=6), st.booleans())
def test_non_canonical_pattern_has_no_false_negatives(host, path, has_path):
    address = f".{host}/{path}" if has_path else f".{host}"
    is_flagged = pc.match_substring_regex(
        address, url_filter._NON_CANONICAL_PATTERN
    ).as_py()
    assert is_flagged or canonical(address) == address


def test_equivalent_urls_cannot_bypass_rule(spark):
    equivalent_urls = [
        "é.test/a%2Fb/",
        "É.test:8080/a%2fb/",
        "me:pw@é.test./%61%2Fb//",
        "é.test/c/../a%2Fb/.",
    ]
    other_urls = [
        "é.test/a/b/",
        "é.test@b.test/a%2Fb/",
        "é.test/a%2Fb/..",
        "[::1]:80/a%2Fb/",
    ]
    pages_df = pages(
        spark, enumerate(f"x://{url}" for url in equivalent_urls + other_urls)
    )
    sites = [(BLOCK, "é.test", "/a%2Fb/")]
    assert to_sorted_tuples(
        url_filter.drop_blocked(pages_df, build_site_rules(sites)), "page_id"
    ) == [
        (page_id,)
        for page_id in range(len(equivalent_urls), len(equivalent_urls + other_urls))
    ]
    assert (
        url_filter.drop_blocked(
            pages_df, build_site_rules(sites, as_written=True)
        ).count()
        == 6
    )


def test_drop_blocked_breaks_rule_ties_and_preserves_duplicates_and_columns(spark):
    urls = ["x://a.test", "x://b.a.test/*", "x://a.test/b", "x://a.tests/"]
    rows = [
        (1, urls[0]),
        (1, urls[0]),
        (2, urls[1]),
        (None, urls[2]),
        (4, urls[3]),
        (5, None),
    ]
    pages_df = pages(spark, rows)
    rules = build_site_rules(
        [(ALLOW, "A.test", ""), (BLOCK, "a.test", ""), (BLOCK, "a.test", "/*")]
    )
    allowed_df = url_filter.drop_blocked(pages_df, rules, otherwise=BLOCK)
    assert allowed_df.columns == pages_df.columns
    assert to_sorted_tuples(allowed_df, "page_id", "url") == sort_rows(
        [rows[0], rows[1], rows[3]]
    )
    assert url_filter.drop_blocked(pages_df, []).count() == len(rows)


def test_rejects_invalid_verdict_and_oversized_automaton(monkeypatch):
    with pytest.raises(ValueError, match="deny"):
        UrlRule("**", "deny")
    monkeypatch.setattr(url_filter, "MAX_AUTOMATON_BYTES", 100)
    with pytest.raises(ValueError, match="too many"):
        Automaton.of(queries.BLOCKED_URL_PATTERNS)
