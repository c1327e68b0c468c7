import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm.globs import MAX_STATES, GlobAutomaton
from marginlens.llm.recipe import URL_RULES
from marginlens.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tests.helpers import select_sorted, collect_rows
from tests.llm.corpus import with_extra_columns

# All URLs here are synthetic.
URL_CASES = {
    "https://a.Example.NET/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?q=/a": ("example.net", "", None, ALLOW),
    "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "http://planet/a.net/": ("planet", "/a.net/", None, ALLOW),
    "x://É.example.com/de/\n://b": (
        "É.example.com",
        "/de/\n://b",
        "example.com/de/",
        BLOCK,
    ),
    "ftp://a.org/fr/": ("a.org", "/fr/", "org/fr/", ALLOW),
    "http://b.net/" + "p" * 300_000: ("b.net", "/" + "p" * 300_000, "net/", BLOCK),
    "example.net/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, urls):
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


def matches_glob(glob, text):
    def to_regex(token):
        return {"*": "[^/]*", "?": "[^/]"}.get(
            token, ".*" if "*" in token else re.escape(token)
        )

    return re.fullmatch("".join(map(to_regex, re.findall(r"\*+|.", glob))), text)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abé/*?", max_size=9), max_size=40), st.lists(st.text("abé/")))
def test_automaton_matches_regex_reference(globs, texts):
    expected = [
        next((n for n, glob in enumerate(globs) if matches_glob(glob, t)), -1)
        for t in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_automaton_handles_thousands_of_globs_across_machine_words():
    automaton = GlobAutomaton(
        [f"*.site{n}.test/{'deep/' * (n % 20)}**" for n in range(2000)]
    )
    texts = [f"www.site{n}.test/{'deep/' * 19}" for n in range(0, 2100, 7)]
    expected = [n if n < 2000 else -1 for n in range(0, 2100, 7)]
    assert automaton.first_match(pa.array(texts)).tolist() == expected


def test_parses_host_and_path_and_assigns_verdict(spark):
    rows = collect_rows(apply_url_rules(pages(spark, [*URL_CASES]), URL_RULES))
    assert {
        r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows
    } == URL_CASES


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        UrlRule(ALLOW, "a?s.test"),
        UrlRule(BLOCK, "AD*.test"),
        UrlRule(ALLOW, "*", "/**.txt"),
    ]
    expected = {
        "http://ads.test": BLOCK,
        "http://x.abs.test/": ALLOW,
        "http://b.test/a/b.txt": ALLOW,
        "http://abs.tester/": BLOCK,
    }
    rows = collect_rows(
        apply_url_rules(pages(spark, [*expected]), rules, default=BLOCK)
    )
    assert {row["url"]: row["verdict"] for row in rows} == expected


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    duplicates = with_extra_columns(
        pages(spark, ["http://a.net/"] * 2), "host", "Path", "rule", "verdict"
    )
    rows = collect_rows(apply_url_rules(duplicates, URL_RULES))
    assert (
        select_sorted(rows, "host", "verdict", "odd.name")
        == [("a.net", BLOCK, "extra")] * 2
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert collect_rows(apply_url_rules(pages(spark, []), URL_RULES)) == []
    assert apply_url_rules(pages(spark, ["http://a.net/"]), []).first().verdict == ALLOW


def test_rejects_invalid_rules():
    for rule_args in [("deny", "a"), (BLOCK, "a/b"), (BLOCK, "**"), (BLOCK, "a", "b")]:
        with pytest.raises(ValueError):
            UrlRule(*rule_args)
    with pytest.raises(ValueError):
        GlobAutomaton(["a" * MAX_STATES])
