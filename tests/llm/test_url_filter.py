import pytest

from salesmart.llm.url_filter import RULE_SCHEMA, filter_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]


@pytest.fixture(scope="module")
def judge(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)

    def run(*pages):
        rows = [(i, url, html, "clash") for i, (url, html) in enumerate(pages)]
        table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
        return [tuple(r)[1:] for r in sorted(filter_urls(table, rules).collect())]
    return run


def test_longest_rule_of_host_and_parents_wins(judge):
    cases = {
        "https://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTP://EXAMPLE.NET/EN/?q": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://x.example.com/de/a?b://c": ("x.example.com", "/de/a", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://a.net?x/": ("a.net", "", None, "allow"),
        "http://a.org/fr/#x": ("a.org", "/fr/", "org/fr/", "allow"),
        "no scheme/at all": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a\nb://É.Org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
    }
    assert judge(*((url, None) for url in cases)) == list(cases.values())


def test_blocks_follow_links_unless_an_alias_is_allowed(judge):
    canonical = '<LINK rel="canonical" data-x=1 href="{}">'
    verdicts = [v for *_, v in judge(
        ("http://one.com/a", canonical.format("http://two.com/b")),
        ("http://two.com/b/?utm_source=x#top", "<meta http-equiv=refresh content='0; url=//bad.net/c'>"),
        ("http://three.com/a", canonical.format("http://four.net/")),
        ("http://five.com/a", canonical.format("http://three.com/a")),
        ("http://six.org/fr/1", canonical.format("http://five.com/a")),
        ("http://seven.com/", canonical.format("/other")),
        ("http://eight.com/", canonical.format("relative")))]
    assert verdicts == ["block", "block", "allow", "allow", "allow", "allow", "allow"]


def test_links_relative_to_the_folder_and_with_entities_count(judge):
    canonical = '<link rel="canonical" href="{}">'
    verdicts = [v for *_, v in judge(
        ("http://one.com/a/b", canonical.format("./c")), ("http://one.com/a/c", canonical.format("http://bad.net/")),
        ("http://two.com/x", canonical.format("http://three.com/?p=1&amp;q=2")),
        ("http://three.com/?p=1&q=2", canonical.format("http://bad.net/2")),
        ("http://four.com", canonical.format("c")), ("http://four.com/c", canonical.format("http://bad.net/3")),
        ("http://five.com/a", canonical.format("#top")), ("http://five.com/", canonical.format("http://bad.net/4")),
        ("http://six.com/a", canonical.format("mailto:bad.net/5")))]
    assert verdicts == ["block"] * 6 + ["allow", "block", "allow"]


def test_empty_table(judge):
    assert judge() == []
