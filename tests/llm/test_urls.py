from __future__ import annotations

import re
from collections import Counter
from random import Random

from fareloom.llm import queries, urls
from fareloom.operators import joins
from tests.llm import by_hand

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
DEFAULT_RULES = [
    (rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES
]


def reference_verdicts(pages: list[tuple], rules: list[tuple]) -> Counter:
    verdicts = Counter()
    for page_id, url in pages:
        address = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = address.partition("/")
        host, path = by_hand.lower(host), slash + rest
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        verdicts[
            page_id,
            host,
            path,
            best and best[0] + best[1],
            best[2] if best else "allow",
        ] += 1
    return verdicts


def test_url_filter_matches_brute_force(spark, medium_dir, table):
    actual = queries.url_filter(spark, medium_dir).collect()
    assert Counter(actual) == reference_verdicts(
        [(row["page_id"], row["url"]) for row in table("pages")], DEFAULT_RULES
    )
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_edge_case_urls(spark):
    addresses = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "HTTP://WWW.Example.COM/en/x?a=b://c",
    ]
    addresses += [
        "http://badexample.com/en/",
        "http://a.example.com/EN/",
        "http://example.com:80/en/",
    ]
    addresses += ["x://É.net/es/\n", "http://a.net?/es/", "http://a.net/fr#/"]
    addresses.append("http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000)
    pages = [*enumerate(addresses), (6, addresses[6]), (0, None), (None, addresses[5])]
    pages_df = by_hand.with_conflicting_columns(
        spark.createDataFrame(pages, PAGES), "host path rule verdict prefix"
    )
    actual = urls.apply_url_rules(
        pages_df,
        spark.createDataFrame(
            [*DEFAULT_RULES, (None, "/", "block"), ("com", "/", None)], RULES
        ),
    )
    assert Counter(actual.collect()) == reference_verdicts(pages, DEFAULT_RULES)


def test_prefix_collisions_with_rules_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    rng = Random(0)

    def generate_address() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("xy/", k=5)][: rng.randint(0, 6)])

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(500)]
    pages = [
        (n, "http://" + "".join(generate_address() if n % 3 else ("a.b", "/x/")))
        for n in range(900)
    ]
    actual = urls.apply_url_rules(
        spark.createDataFrame(pages, PAGES),
        spark.createDataFrame(rules, RULES),
        prefix_bytes=1,
    )
    assert Counter(actual.collect()) == reference_verdicts(pages, rules)


def test_empty_tables(spark):
    assert (
        urls.apply_url_rules(
            spark.createDataFrame([], PAGES),
            spark.createDataFrame(DEFAULT_RULES, RULES),
        ).collect()
        == []
    )
    actual = urls.apply_url_rules(
        spark.createDataFrame([(1, "a://b/c")], PAGES),
        spark.createDataFrame([], RULES),
        "block",
    )
    assert actual.collect() == [(1, "b", "/c", None, "block")]
