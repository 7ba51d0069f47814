import itertools
import random

import pytest
from pyspark.sql.functions import lit, xxhash64

from alicerce.errors import DataQualityError
from alicerce.llm import queries, statements, url_filter
from alicerce.llm.__main__ import main
from alicerce.llm.url_filter import UrlRules, filter_urls
from tests.compare import assert_same_rows, assert_same_table, run_duckdb
from tests.llm import samples

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def make_urls_df(spark, urls):
    return samples.table(spark, [(url,) for url in urls], "url STRING").coalesce(2)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    edge_case_rules = [
        ("Example.COM", "de/", "allow"),
        (None, "/", "block"),
        ("org", None, "perhaps"),
    ]
    rules = UrlRules.build(
        samples.table(spark, [*queries.URL_RULES, *edge_case_rules], RULES_SCHEMA)
    )
    long_path = "/en/" + "x" * 500_000
    expected = [
        (
            "s://A.Example.NET/en/1?q=/de/#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("x://É.org/fr/\n://net/", "É.org", "/fr/\n://net/", "org/fr/", "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None, None)],
    ]
    pages_df = samples.with_clashing_columns(
        make_urls_df(spark, [row[0] for row in expected])
    )
    verdicts_df = filter_urls(
        pages_df.withColumn("rule", lit(7)).withColumn("s", lit(7)), rules
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    samples.assert_clashing_columns_survive(verdicts_df)
    assert filter_urls(make_urls_df(spark, []), rules).collect() == []


@pytest.mark.parametrize("digests", [2**62, 5])
def test_multi_file_index_with_hash_collisions_matches_brute_force(
    spark, monkeypatch, digests
):
    monkeypatch.setattr(url_filter, "_digest", lambda rule: xxhash64(rule) % digests)
    rng = random.Random(1)
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product("abc", repeat=n)
    ]
    paths = ["", "/", "/x", "/xy", "/x/", "/x/y", "/é"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (*host_path, rng.choice(["allow", "block"]))
        for host_path in rng.sample(host_paths, 60)
    ]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        rule = max(matches, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        return (rule[0] + rule[1], rule[2]) if rule else (None, "block")

    index = UrlRules.build(samples.table(spark, rules, RULES_SCHEMA), file_bytes=500)
    pages_df = make_urls_df(spark, [f"s://{host}{path}" for host, path in host_paths])
    verdicts_df = filter_urls(pages_df, index, default="block")
    assert len(index.files) > 1
    assert_same_rows(
        verdicts_df.drop("url"),
        [(*host_path, *find_longest_match(*host_path)) for host_path in host_paths],
    )


def test_empty_rule_set_allows_all_urls_and_oversized_rule_set_raises(spark):
    verdicts_df = filter_urls(
        make_urls_df(spark, ["s://a/"]),
        UrlRules.build(samples.table(spark, [], RULES_SCHEMA)),
    )
    assert verdicts_df.collect() == [("s://a/", "a", "/", None, "allow")]
    with pytest.raises(DataQualityError, match="over 10"):
        UrlRules.build(
            samples.table(spark, queries.URL_RULES, RULES_SCHEMA), max_bytes=10
        )


def test_cli_query_matches_reference_sql(spark, medium_dir, tmp_path):
    main(["url_verdicts", "--data", medium_dir, "--output", str(tmp_path / "verdicts")])
    expected = run_duckdb(medium_dir, statements.URL_VERDICTS_SQL)
    assert_same_table(spark.read.parquet(str(tmp_path / "verdicts")), expected)
