"""Test trie-based URL filtering against a linear scan of all rules."""

import pickle
import random
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from failwatch.llm import definitions, queries, url_filter
from failwatch.llm.url_filter import Rule, build_trie, filter_urls
from tests.comparing import plan_of
from tests.llm.corpus import to_multiset, run_reference_sql

PAGE_SCHEMA = "page_id long, url string, host string, verdict int"


def plain_verdict(page):
    _, host, path, *_ = urlsplit(page["url"])
    host = host.lower()
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in host_rules
        if path.startswith(rule.path)
    ]
    return (
        page["page_id"],
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
    )


def get_verdicts(trie, addresses):
    rule_texts, verdicts = trie.longest_matches(*map(pa.array, zip(*addresses)))
    return [
        text and (text, verdict)
        for text, verdict in zip(rule_texts.to_pylist(), verdicts.to_pylist())
    ]


def test_corpus_verdicts_match_reference_without_shuffle(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert "Exchange" not in plan_of(verdicts_df) and "html" not in plan_of(verdicts_df)
    assert to_multiset(verdicts_df) == run_reference_sql(
        definitions.URL_VERDICTS, medium_dir, "pages"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        map(plain_verdict, pq.read_table(f"{medium_dir}/pages.parquet").to_pylist())
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_trie_finds_longest_matching_rule(hashes_collide, monkeypatch):
    if hashes_collide:
        monkeypatch.setattr(
            url_filter, "name_pairs", lambda parents, steps: steps % np.uint64(3)
        )
    rng = random.Random(1)

    def random_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))

    rules = [
        Rule(rng.choice(["allow", "block"]), *random_address()) for _ in range(300)
    ] + [Rule("block", "ab", "")]
    rules += [Rule("block", "é..c", "/é😀"), Rule("allow", "c", "/\x00")]
    addresses = [random_address() for _ in range(2000)] + [
        ("a.ab", ""),
        ("a", ""),
        ("", ""),
    ]
    addresses += [
        ("a.é..c", "/é😀b/"),
        ("é..c", "/é"),
        ("é.c", "/\x00a"),
        ("c.", "/\x00"),
        (".ab", "//"),
    ]
    for (host, path), actual in zip(
        addresses, get_verdicts(build_trie(rules), addresses), strict=True
    ):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        assert actual == (best and (best.host + best.path, best.verdict))


def test_large_blocklist_serializes_compactly():
    trie = build_trie(
        Rule("block", f"site{number}.example") for number in range(50_000)
    )
    assert len(pickle.dumps(tuple(trie))) < 50 * len(trie.parents)
    actual = get_verdicts(
        trie, [("www.site49999.example", "/a"), ("site50000.example", "/a")]
    )
    assert actual == [("site49999.example/", "block"), None]


def test_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://É.Example.NET/en/x?to=a://b#c": (
            "É.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/\n": ("notexample.net", "/en/\n", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "://org/fr/"
        + "a/" * 100_000: ("org", "/fr/" + "a/" * 100_000, "org/fr/", "allow"),
    }
    rows = [(page_id, url, "x", 0) for url in expected for page_id in (1, 1, None)]
    verdicts_df = filter_urls(
        spark.createDataFrame(rows, PAGE_SCHEMA), queries.URL_RULES
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *expected[url]) for page_id, url, *_ in rows
    )


def test_empty_input_and_empty_rules(spark):
    assert (
        filter_urls(spark.createDataFrame([], PAGE_SCHEMA), queries.URL_RULES).count()
        == 0
    )
    assert (
        filter_urls(
            spark.createDataFrame([(1, "a://b/", "", 0)], PAGE_SCHEMA), [], "block"
        )
        .first()
        .verdict
        == "block"
    )


def test_rejects_invalid_rules_and_oversized_tries():
    with pytest.raises(ValueError, match="Not a rule"):
        build_trie([Rule("deny", "net")])
    with pytest.raises(ValueError, match="too many"):
        build_trie(queries.URL_RULES, max_nodes=5)
    with pytest.raises(ValueError, match="too many"):
        build_trie(queries.URL_RULES, max_bytes=20)
