from urllib.parse import urlsplit

from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    TemplateTreeConfig,
    UrlRule,
    classify_urls,
)
from tablewright.sources.tables import read_table
from tests.llm.support import with_clashing_columns
from tests.support import as_multiset, data_dir

PAGES_SCHEMA = "url string, unwanted boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    cases = [
        (
            "http://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
        ("x://net/", "net", "/", "net/", BLOCK),
        ("x://net/", "net", "/", "net/", BLOCK),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("a?b://É.org/fr/\n://c#d", "É.org", "/fr/\n://c", "org/fr/", ALLOW),
        ("://example.com/de/" + "x/" * 9000, "example.com", "/de/" + "x/" * 9000)
        + ("example.com/de/", BLOCK),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_clashing_columns(frame("url string", *[case[:1] for case in cases]))
    classified_df = classify_urls(
        pages_df, F.lit(None), jobs.URL_RULES, TemplateTreeConfig(levels=2)
    )
    assert as_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == as_multiset(cases)
    assert {row["shape"] for row in classified_df.collect()} == {"extra"}


def test_templates_split_by_label_and_generalize_to_unlabelled_pages(frame):
    def make_pages(prefix, unwanted, names):
        return [
            (f"{prefix}{name}", unwanted if n % 2 else None)
            for n, name in enumerate(names)
        ]

    numeric_names = [f"{n}.html" for n in range(60)]
    slugs = [f"story-{n}" for n in range(60)]
    rows = [
        *make_pages("http://a.example/news/", False, slugs),
        *make_pages("http://a.example/blog/", False, numeric_names),
        *make_pages("http://a.example/tag/", True, slugs),
        *make_pages("http://a.example/user/7/posts/", False, numeric_names),
        *make_pages("http://a.example/user/8/ads/", True, numeric_names),
        *make_pages("http://b.example/tag/", False, numeric_names),
        *make_pages("http://b.example/shop/", False, numeric_names),
        ("http://b.example/rare/1/2", True),
    ]
    allow_rule = UrlRule(ALLOW, "a.example", "/tag/story-59")
    classified_df = classify_urls(frame(PAGES_SCHEMA, *rows), "unwanted", [allow_rule])
    by_url = {row.url.removeprefix("http://"): row for row in classified_df.collect()}
    unwanted_urls = {
        url for url in by_url if url.startswith(("a.example/tag/", "a.example/user/8/"))
    }
    assert {
        url for url, row in by_url.items() if row.verdict == BLOCK
    } == unwanted_urls - {"a.example/tag/story-59"}
    assert by_url["a.example/tag/story-0"].template == "/tag/*"
    assert by_url["a.example/user/8/ads/0.html"].template.endswith("/*/ads/*")
    assert (
        by_url["b.example/tag/0.html"].template
        == by_url["b.example/shop/0.html"].template
    )


def test_empty_input(frame):
    assert classify_urls(frame(PAGES_SCHEMA), "unwanted").collect() == []


def test_url_report_matches_reference(spark):
    input_dir, expected = data_dir("sf0.01"), []
    for page in read_table(spark, input_dir, "pages").collect():
        host, path = urlsplit(page.url)[1:3]
        matching_rules = [
            rule.name
            for rule in jobs.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(
            (page.page_id, host, path, max(matching_rules, key=len, default=None))
        )
    assert as_multiset(
        [row[:4] for row in jobs.url_verdicts(spark, input_dir).collect()]
    ) == as_multiset(expected)


def test_learned_verdicts_block_unwanted_hosts_with_few_false_positives(spark):
    learned_df = jobs.url_verdicts(spark, data_dir("sf0.1")).filter("rule IS NULL")
    is_unwanted_host = F.col("host").rlike("|".join(jobs.UNWANTED_HOST_WORDS))
    confusion_matrix = as_multiset(learned_df.select(is_unwanted_host, "verdict"))
    assert confusion_matrix[True, BLOCK] > 0 == confusion_matrix[True, ALLOW]
    assert confusion_matrix[False, BLOCK] < 0.01 * confusion_matrix[False, ALLOW]
