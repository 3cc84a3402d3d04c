from collections import Counter
from random import Random

import pytest

from quaywatch.llm.urls import apply_url_rules, build_rule_table
from tests.llm.made_up import table, add_conflicting_columns

RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("block", "example.org", "/ad"),
    ("allow", "example.org", "/ad"),
    ("block", "bare.test", None),
    ("block", None, "/"),
]


def test_edge_case_urls_get_expected_verdicts(spark):
    long_path = "/a" * 100_000
    expected = [
        (
            "HTTP://WWW.EXAMPLE.NET/en/x?y=/#z",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://anexample.net/en/", "anexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://a.net/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "http://É.example.org/advert",
            "É.example.org",
            "/advert",
            "example.org/ad",
            "block",
        ),
        ("x://bare.test#/", "bare.test", "", "bare.test", "block"),
        (
            f"://{'a.' * 5000}net{long_path}",
            f"{'a.' * 5000}net",
            long_path,
            "net/",
            "block",
        ),
        *[("http://net/\n", "net", "/\n", "net/", "block")] * 2,
        *((url, "", "", None, "allow") for url in (None, "", "example.net/")),
    ]
    pages = add_conflicting_columns(
        table(spark, "url STRING", expected), "host rule verdict decision page"
    )
    actual = apply_url_rules(pages, build_rule_table(spark, RULES)).select(
        "url", "host", "path", "rule", "verdict", "decision"
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        (*row, "clash") for row in expected
    )


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = Random(6)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    pages = table(
        spark,
        "url STRING",
        [("http://" + "".join(generate_host_and_path()),) for _ in range(500)],
    )
    for row in apply_url_rules(
        pages,
        table(spark, "verdict STRING, host STRING, path STRING", rules),
        prefix_bytes=1,
    ).collect():
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            table(spark, "url STRING", []), build_rule_table(spark, RULES)
        ).collect()
        == []
    )
    pages = table(spark, "url STRING", [("http://example.net/",)])
    assert (
        apply_url_rules(pages, build_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            table(spark, "url STRING", []),
            build_rule_table(spark, [("deny", "net", "/")]),
        )
