"""Tests for URL rules and the gradient-boosted tree fallback. All URLs are synthetic test data."""

import random
import re

from rentloom.llm.queries import SPAM_WORDS, URL_RULES, url_verdicts
from rentloom.llm.urls import fit_url_model, classify_urls
from tests.llm.texts import random_words, table, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
LONG_PATH = "/de/" + "x1/" * 100_000

EXPECTED_URL_VERDICTS = {
    "https://WWW.Example.NET/en/a?x=/b#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?to=/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "x://É.a.org/fr/\nb://c.net/": ("É.a.org", "/fr/\nb://c.net/", "org/fr/", "allow"),
    f"://example.com{LONG_PATH}": (
        "example.com",
        LONG_PATH,
        "example.com/de/",
        "block",
    ),
    "file:///de/": ("", "/de/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return with_clashing_columns(table(spark, rows, "page_id bigint, url string"))


def test_longest_matching_rule_applies_and_untrained_model_defaults_to_allow(spark):
    model = fit_url_model(
        table(spark, [(None, True), ("http://a.org/", None)], LABELLED_URLS_SCHEMA)
    )
    rows = [
        *enumerate(EXPECTED_URL_VERDICTS),
        (None, "http://net/"),
        (3, "http://net/"),
    ]
    verdicts_df = classify_urls(pages(spark, rows), URL_RULES, model).drop(
        "block_score"
    )
    assert collect_sorted_rows(verdicts_df) == collect_sorted_rows(
        (key, *EXPECTED_URL_VERDICTS[url]) for key, url in rows
    )
    assert collect_sorted_rows(classify_urls(pages(spark, []), [], model)) == []


def test_model_accuracy_on_held_out_urls(spark):
    rng = random.Random(9)

    def make_labelled_url():
        host, folder, name = random_words(rng, 3)
        spam_urls = [
            f"http://{host}.top/{folder}/{name}",
            f"http://{rng.getrandbits(64):x}.com/{name}",
            f"http://{host}.com/{name}?a=1&b=2&c=3&aff={rng.randrange(99)}",
            f"http://{host}.org/{folder}/{name}.exe",
            f"http://{host}.org/{'/'.join(random_words(rng, 7))}",
        ]
        clean_url = f"http://{host}.{rng.choice(['com', 'org'])}/{folder}/{name}{rng.choice(['', '.html', '?page=2'])}"
        return (
            (rng.choice(spam_urls), True) if rng.random() < 0.4 else (clean_url, False)
        )

    noisy_rows = [
        (url, blocked != (rng.random() < 0.05))
        for url, blocked in (make_labelled_url() for _ in range(3000))
    ]
    model = fit_url_model(
        with_clashing_columns(table(spark, noisy_rows, LABELLED_URLS_SCHEMA)),
        max_labelled=2000,
    )
    held_out = [make_labelled_url() for _ in range(500)]
    predictions = classify_urls(
        pages(spark, enumerate(url for url, _ in held_out)), [], model
    ).collect()
    assert (
        sum((row.verdict == "block") == held_out[row.page_id][1] for row in predictions)
        >= 0.97 * 500
    )


def test_blocks_sample_spam_hosts_in_single_url_scan(spark, large_sample):
    verdicts_df = url_verdicts(spark, large_sample)
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Exchange|html:", get_physical_plan(verdicts_df)
    )
    unmatched_rows = verdicts_df.where("rule IS NULL").collect()
    spam_ids = {
        row.page_id
        for row in unmatched_rows
        if set(re.split("[.-]", row.host)) & set(SPAM_WORDS)
    }
    assert (
        {row.page_id for row in unmatched_rows if row.verdict == "block"}
        == spam_ids
        != set()
    )
