from pixelvet.llm.queries import SITE_RULES
from pixelvet.llm.url_filter import UrlRule, Vocabulary, classify_urls
from pixelvet.runtime import create_literal_df
from tests.llm.corpus import collect_sorted


# All URLs in these tests are fictitious.
def collect_url_verdicts(spark, urls, *classifier_args):
    rows = [(page_id, url, "clash", "clash") for page_id, url in enumerate(urls)]
    pages_df = create_literal_df(
        spark, rows, "page_id INT, url STRING, host STRING, soft_hits STRING"
    )
    return collect_sorted(classify_urls(pages_df, *classifier_args), "page_id")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/porn": ("example.org", "/ES/porn", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_verdicts(spark, cases, SITE_RULES)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual
    ] == list(cases.values())


def test_keyword_filter_matches_whole_words_and_applies_soft_threshold(spark):
    cases = {
        "http://example.net/PORN1": (1, 0, "block"),
        "http://example.net/?q=%76iagra": (1, 0, "block"),
        "http://example.net/" + "a/" * 600_000 + "xxx": (1, 0, "block"),
        "http://specialist.example.net/essex/alphabet": (0, 0, "allow"),
        "http://casino.example.net/casino/casino": (0, 1, "allow"),
        "http://casino.example.net/bonus": (0, 2, "block"),
        "http://example.net/free-hot-tea": (0, 2, "allow"),
    }
    actual = collect_url_verdicts(spark, cases)
    assert [
        (row["strict_hits"], row["soft_hits"], row["verdict"]) for row in actual
    ] == list(cases.values())


def test_handles_tied_rules_duplicate_urls_and_empty_input(spark):
    rules = [UrlRule("allow", "net", "/"), UrlRule("block", "net", "/")]
    actual = collect_url_verdicts(
        spark, ["http://example.net/"] * 2, rules, Vocabulary(strict=(), soft={})
    )
    assert [row["verdict"] for row in actual] == ["block", "block"]
    assert collect_url_verdicts(spark, []) == []
