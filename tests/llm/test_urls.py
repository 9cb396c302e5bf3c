import random
import re
from collections import Counter

import pytest

from starmart.llm.queries import CRAWL_RULES, url_verdicts
from starmart.llm.urls import RULE_SCHEMA, evaluate_urls
from tests.llm.corpora import collect_by_id, read_stored_rows, table


def reference_impl(url, rules, default="allow"):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, default))


def evaluate_url_rules(spark, rows, rules, **options):
    pages_df = table(spark, rows, "page_id long, url string")
    result_df = evaluate_urls(pages_df, table(spark, rules, RULE_SCHEMA), **options)
    return Counter(map(tuple, result_df.collect()))


def test_sample_matches_brute_force(spark, sample):
    urls_by_id = {
        page["page_id"]: page["url"] for page in read_stored_rows(sample, "pages")
    }
    expected = {
        n: (n, *reference_impl(url, CRAWL_RULES)) for n, url in urls_by_id.items()
    }
    assert collect_by_id(url_verdicts(spark, sample)) == expected


def test_nested_rules_across_partitions_match_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 3)))

    def random_path(length):
        return rng.choice(["", *["/" + "".join(rng.choices("a/.😀", k=length))] * 4])

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path(n % 4))
        for n in range(300)
    ]
    url_prefixes = ["http://", "http://x.", "http://."]
    rows = [
        (n, rng.choice(url_prefixes) + random_host() + random_path(n % 6))
        for n in range(3000)
    ]
    expected = Counter(
        (n, url, *reference_impl(url, rules, "block")) for n, url in rows
    )
    assert evaluate_url_rules(spark, rows, rules, default="block") == expected


def test_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http:///es/",
        "http://org",
        "http://a.org?/es/",
    ]
    urls += [
        "HTTP://A.Example.ORG/es/x#y",
        "http://example.org/ES/",
        "http://notexample.org/es/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://example.org./es/",
        "x?u=http://É.com/de/\n://b/",
    ]
    urls += [f"http://{'a.' * 20_000}example.org/en/1{'2' * 100_000}"]
    rows = [*enumerate(urls), (None, urls[7]), (7, urls[7]), (7, urls[8])]
    expected = Counter((n, url, *reference_impl(url, CRAWL_RULES)) for n, url in rows)
    assert evaluate_url_rules(spark, rows, CRAWL_RULES) == expected


def test_edge_case_rules(spark):
    rules = [("allow", "A.net", None), ("block", "a.net", ""), (None, "b.net", "/")]
    rules += [("block", None, "/"), ("block", "", ""), ("block", "net", "b")]
    actual = evaluate_url_rules(
        spark, [(1, "http://x.a.net"), (2, "http://b.net/"), (3, None)], rules
    )
    assert {row[0]: row[4:] for row in actual} == {
        1: ("a.net", "block"),
        2: (None, "allow"),
        3: (None, "allow"),
    }
    with pytest.raises(Exception, match="must allow or block"):
        evaluate_url_rules(spark, [], [("maybe", "net", "/")])


def test_empty_tables(spark):
    assert not evaluate_url_rules(spark, [], CRAWL_RULES)
    assert list(evaluate_url_rules(spark, [(1, "a://b/c")], [])) == [
        (1, "a://b/c", "b", "/c", None, "allow")
    ]
