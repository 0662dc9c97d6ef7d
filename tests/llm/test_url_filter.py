import random
import re

from tallystar.llm import queries, queries_sql
from tallystar.llm.url_filter import evaluate_urls
from tests.llm.support import run_duckdb_query, with_conflicting_columns
from tests.support import sort_rows, records, collect_sorted_tuples, table


def run_url_filter(spark, urls, rules):
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string", urls), "host", "key"
    )
    return evaluate_urls(
        pages_df, table(spark, "verdict string, host string, path string", rules)
    )


def reference_url_filter(urls, rules):
    for page_id, url in urls:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_parses_and_filters_edge_case_urls(spark):
    cases = {
        "http://WWW.Example.ORG/es/x?q=/en/1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/://a.org/": ("É.com", "/de/://a.org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"://{'a.' * 50_000}com/de/\n": (
            f"{'a.' * 50_000}com",
            "/de/\n",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = collect_sorted_tuples(
        run_url_filter(spark, enumerate(cases), queries.URL_RULES)
    )
    assert result == [(n, *expected) for n, expected in enumerate(cases.values())]


def test_nested_rules_apply_across_range_partitions(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, segment_limit):
        host = ".".join(
            rng.choices(["a", "b", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/é"], k=rng.randrange(segment_limit))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 3))
        for _ in range(150)
    ]
    urls = [
        (
            n,
            (
                "http://{}{}".format(*generate_host_and_path(4, 5))
                if n % 3
                else "http://b.a.a/a/"
            ),
        )
        for n in range(2400)
    ]
    assert collect_sorted_tuples(run_url_filter(spark, urls, rules)) == list(
        reference_url_filter(urls, rules)
    )


def test_handles_edge_case_rules_and_duplicate_rows(spark):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        (None, "a.org", "/x"),
        ("allow", None, "/x/long"),
    ]
    urls = [(None, "http://a.org/x/long"), (1, "http://a.org"), (1, "http://a.org")]
    verdicts = collect_sorted_tuples(
        run_url_filter(spark, urls, rules), "page_id", "rule", "verdict"
    )
    assert verdicts == [(page_id, "a.org", "block") for page_id, _ in urls]


def test_duplicate_pages_do_not_cause_partition_skew(spark, like_a_cluster, measured):
    pages_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 2 = 0, null, id) AS page_id",
        "'http://a.com/de/' || (id % 2 * id) AS url",
    )
    rules_df = table(
        spark, "verdict string, host string, path string", queries.URL_RULES
    )
    with measured() as metrics:
        verdict_counts = collect_sorted_tuples(
            evaluate_urls(pages_df, rules_df).groupBy("verdict").count()
        )
    assert verdict_counts == [("block", 24_000)]
    # Each page is looked up under two domains, so with skew two tasks would get 12,000 rows each.
    assert max(metrics.received) < 10_000


def test_handles_empty_inputs(spark):
    assert records(run_url_filter(spark, [], queries.URL_RULES)) == []
    assert collect_sorted_tuples(run_url_filter(spark, [(1, "a://b")], [])) == [
        (1, "b", "", None, "allow")
    ]


def test_query_matches_reference_sql(spark, data_root, sample_dir):
    expected = sort_rows(run_duckdb_query(data_root, queries_sql.URL_VERDICTS))
    assert collect_sorted_tuples(queries.url_verdicts(spark, sample_dir)) == expected
