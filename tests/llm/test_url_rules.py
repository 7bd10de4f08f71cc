"""Tests for URL rule precedence and the handling of hash prefix collisions."""

from hashlib import sha256
from itertools import count

from shelfcast.llm import queries
from shelfcast.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql

EXPECTED_RULE_BY_URL = {
    None: None,
    "": None,
    "example.org/es/": None,
    "http://example.org": None,
    "http://example.org?x=/es/": None,
    "http://org/": "org/",
    "http://cyborg/": None,
    "http://notexample.org/es/1": "org/",
    "HTTP://A.B.Example.ORG/es/1#top": "example.org/es/",
    "http://example.org/ES/1": "org/",
    "http://example.org/es": "org/",
    "http://example.org/en/123?q": "example.org/en/1",
    "http://example.org:80/es/": None,
    "http://example.org./es/": None,
    "://É..com/de/\nx": "com/de/",
    "x://a.com/fr/://example.org/es/": "com/fr/",
    "http:///es/": None,
    f"http://{'a.' * 5000}com/de/{'b/' * 5000}": "com/de/",
}


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")


def collect_decisions(verdicts_df):
    return [(row.rule, row.verdict) for row in verdicts_df.orderBy("page_id").collect()]


def test_edge_case_urls_match_expected_rules(spark, tmp_path):
    make_pages(spark, EXPECTED_RULE_BY_URL).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert [rule for rule, _ in collect_decisions(verdicts_df)] == list(
        EXPECTED_RULE_BY_URL.values()
    )
    assert_same_rows(verdicts_df, run_sql(queries.URL_VERDICTS_SQL, tmp_path, "pages"))


def test_sample_pages_match_sql(spark, medium_dir):
    assert_same_rows(
        queries.url_verdicts(spark, medium_dir),
        run_sql(queries.URL_VERDICTS_SQL, medium_dir, "pages"),
    )


def test_longest_rule_takes_precedence_and_ties_resolve_to_block(spark):
    rules = [
        ("NET", None, BLOCK),
        ("a.net", "/", ALLOW),
        ("net", "/x/", BLOCK),
        (None, "/", ALLOW),
        ("io", "/", None),
    ]
    pages = make_pages(
        spark, ["http://b.net", "http://a.net/y", "http://a.net/x/", "http://a.io/"]
    )
    verdicts_df = apply_url_rules(
        pages, create_rule_table(spark, rules * 2), default="review"
    )
    assert collect_decisions(verdicts_df) == [
        ("net", BLOCK),
        ("a.net/", ALLOW),
        ("net/x/", BLOCK),
        (None, "review"),
    ]


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_hash_prefix = {}
    for host in (f"h{i}.net" for i in count()):
        if (
            colliding_host := host_by_hash_prefix.setdefault(
                sha256(f"{host}/".encode()).digest()[:4], host
            )
        ) != host:
            break
    pages = make_pages(spark, [f"http://{host}/", f"http://{colliding_host}/"])
    verdicts_df = apply_url_rules(
        pages, create_rule_table(spark, [(colliding_host, "/", BLOCK)])
    )
    assert collect_decisions(verdicts_df) == [
        (None, ALLOW),
        (f"{colliding_host}/", BLOCK),
    ]


def test_handles_duplicate_pages_conflicting_columns_and_empty_tables(spark):
    pages = make_pages(spark, ["http://a.org/"]).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS verdict"
    )
    rules = create_rule_table(spark, queries.URL_RULES)
    assert collect_decisions(apply_url_rules(pages.union(pages), rules)) == [
        ("org/", ALLOW)
    ]
    assert collect_decisions(apply_url_rules(pages, create_rule_table(spark, []))) == [
        (None, ALLOW)
    ]
    assert collect_decisions(apply_url_rules(pages.limit(0), rules)) == []
