"""Test that the token index selects the same URL rule as brute-force matching."""

import re
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from shelfstar.llm.queries import URL_RULES, url_filters
from shelfstar.llm.url_filters import index_rules, apply_url_rules
from shelfstar.model import WEB_PAGES
from tests.llm.samples import create_df, sorted_rows, with_clashing_columns
from tests.support.tables import write_tables

RULES_SCHEMA = "rule string, action string"
URLS_SCHEMA = "page_id long, url string"


def matches_rule(rule, host, path):
    rule_host, slash, rule_path = rule.partition("/")
    host_pattern = re.escape(rule_host.lower() or "*").replace(r"\*", ".*")
    path_pattern = re.escape(slash + rule_path.removesuffix("$")).replace(r"\*", ".*")
    match_path = re.fullmatch if rule_path.endswith("$") else re.match
    return re.fullmatch(rf"(.*\.)?{host_pattern}", host) and match_path(
        path_pattern, path
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x/" * 100_000
    cases = [
        (
            1,
            "ftp://A.Example.ORG/es/x?q=/#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (3, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (5, "http://example.org?x=/es/", "example.org", "", None, "allow"),
        (6, "http://a.net/x://b.com/de/", "a.net", "/x://b.com/de/", None, "allow"),
        (7, "http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (8, "com/de/", "", "", None, "allow"),
        (
            9,
            f"a://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        (None, None, "", "", None, "allow"),
        *[(None, "://com/de/\n", "com", "/de/\n", "com/de/", "block")] * 2,
    ]
    pages_df = with_clashing_columns(
        create_df(spark, [case[:2] for case in cases], URLS_SCHEMA)
    )
    result_df = apply_url_rules(
        pages_df, create_df(spark, URL_RULES.items(), RULES_SCHEMA)
    )
    assert sorted_rows(result_df) == sorted_rows(
        (page_id, *expected) for page_id, _, *expected in cases
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_reference(spark, capsys):
    rng = Random(1)

    def make_random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet.split(), k=rng.randint(0, max_length)))

    urls = [
        (make_random_string("a b . -", 5), "/" + make_random_string("a b 1 / . + (", 6))
        for _ in range(400)
    ]
    patterns = (
        make_random_string("a B . *", 3)
        + "/"
        + make_random_string("a b 1 / . + ( * $", 4)
        for _ in range(300)
    )
    rules = [
        (pattern, rng.choice(["allow", "block"])) for pattern in (*patterns, "a.b", "b")
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matches = [
            (-len(rule), action == "allow", rule, action)
            for rule, action in rules
            if matches_rule(rule, *url)
        ]
        expected.append((page_id, *min(matches, default=(None, "block"))[-2:]))

    pages_df = create_df(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
        URLS_SCHEMA,
    )
    result_df = apply_url_rules(
        pages_df,
        create_df(spark, [*rules, (None, "block")], RULES_SCHEMA),
        default="block",
    )
    assert sorted_rows(result_df, "page_id", "rule", "verdict") == sorted_rows(expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_spam_patterns_apply_only_when_no_explicit_rule_matches(spark, tmp_path):
    # These hostnames are synthetic.
    cases = [
        ("http://m.Casino-win.example.com/en/1", None, "block"),
        ("http://free-bets.example.net", None, "block"),
        ("http://ads.example.net/", None, "block"),
        ("http://best-poker-room.example.net/", None, "block"),
        ("http://roads.adsorb.example.net/casino.html", None, "allow"),
        ("http://casino-win.example.com/fr/1", "com/fr/", "allow"),
        ("http://casino-win.example.com/de/1", "com/de/", "block"),
        (None, None, "allow"),
    ]
    pages = [(page_id, url, "") for page_id, (url, *_) in enumerate(cases)]
    result_df = url_filters(spark, write_tables(tmp_path, {WEB_PAGES: pages}))
    expected = [
        (page_id, rule, verdict) for page_id, (_, rule, verdict) in enumerate(cases)
    ]
    assert sorted_rows(result_df, "page_id", "rule", "verdict") == expected


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    addresses = [("shop.com/cart/1",), ("shop.com/news/1",), ("blog.com/news/2",)]
    expected_tokens = {
        "shop.com/cart/": "cart",
        "blog.com/news/7": "blog",
        "*op.com/ca*": "com",
        "/x*": "",
    }
    rules_df = create_df(
        spark, [(rule, "block") for rule in expected_tokens], RULES_SCHEMA
    )
    index_df = index_rules(rules_df, create_df(spark, addresses, "address string"))
    assert dict(sorted_rows(index_df, "rule", "token")) == expected_tokens


def test_rejects_unknown_action(spark):
    with pytest.raises(SparkRuntimeException, match="unknown action deny"):
        apply_url_rules(
            create_df(spark, [], URLS_SCHEMA),
            create_df(spark, [("com/", "deny")], RULES_SCHEMA),
        )
