"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import itertools
import re
from collections import Counter

from riskloom.llm.url_filter import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from riskloom.sources.tables import create_small_df
from tests.llm.corpora import make_documents_df, split_ascii_words
from tests.support import get_physical_plan

SITE_RULES_SCHEMA = "action string, host string, path string"
PATTERN_RULES_SCHEMA = "action string, pattern string"


def pages(spark, rows):
    return make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def brute_force_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = "".join(split_ascii_words(host))
    matching_rules = [
        (len(site + prefix), action, site + prefix)
        for action, site, prefix in rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_site_rules_match_brute_force(spark):
    rules = [
        *[
            ("block", "net", "/"),
            ("allow", "example.net", "/en/"),
            ("block", "a-b.org", "/e"),
        ],
        *[("allow", "a-b.org", "/e"), ("block", "com", ""), ("block", "org", "/*(x")],
    ]
    hosts = [
        "net",
        "Example.NET",
        "x.example.net",
        "notexample.net",
        "a.planet",
        "example.net:80",
    ]
    hosts += ["a-b.org", "É.com", "com.org", "a.commerce", "", "net.", "u@example.net"]
    paths = [
        "",
        "/",
        "/en/",
        "/EN/",
        "/en",
        "/eel?q#f",
        "?/en/",
        "#/en/",
        "/a.net/",
        "/*(x\n",
    ]
    urls = [f"https://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [
        None,
        "",
        "example.net/en/",
        "a://b://c.net/",
        "http://a.net/" + "x/" * 50_000,
    ]
    rows = [*enumerate(urls), (1, urls[1]), (None, urls[1]), (1, urls[12])]
    incomplete_rules = [(None, "org", "/"), ("block", None, "")]
    rules_df = compile_site_rules(
        create_small_df(spark, rules + incomplete_rules, SITE_RULES_SCHEMA)
    )
    verdicts_df = apply_url_rules(pages(spark, rows), rules_df)
    actual = verdicts_df.select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in rows
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_pattern_rules_apply_when_no_site_rule_matches(spark, without_broadcasts):
    expected = {
        "x://my-CASINO.org": "^casino^",
        "x://casinos.org": None,
        "x://ads.a.org/": "||ads^",
        "x://a.org/ads/": None,
        "x://a.org/Shop/7/cart": "/shop/*/cart",
        "x://a.org/backtracking": "track",
        "x://safe.org/casino": "safe.org/",
    }
    patterns = [
        ("block", pattern)
        for pattern in ("^casino^", "||ads^", "/shop/*/cart", "track")
    ]
    rules_df = compile_pattern_rules(
        create_small_df(spark, patterns, PATTERN_RULES_SCHEMA)
    ).union(
        compile_site_rules(
            create_small_df(spark, [("allow", "safe.org", "/")], SITE_RULES_SCHEMA)
        )
    )
    verdicts_df = apply_url_rules(pages(spark, enumerate(expected)), rules_df)
    assert dict(verdicts_df.select("url", "rule").collect()) == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = compile_site_rules(
        create_small_df(
            spark, [("block", "example.net", "/en/page")], SITE_RULES_SCHEMA
        )
    )
    counts_df = create_small_df(
        spark, [("example", 9), ("net", 2), ("en", 5)], "token string, count long"
    )
    assert index_rules(rules_df, counts_df).first().token == "net"


def test_handles_empty_rules_and_pages(spark):
    empty_rules_df = compile_site_rules(create_small_df(spark, [], SITE_RULES_SCHEMA))
    assert (
        apply_url_rules(pages(spark, [(1, "x://a.net/")]), empty_rules_df)
        .first()
        .verdict
        == "allow"
    )
    assert apply_url_rules(pages(spark, []), empty_rules_df).collect() == []
