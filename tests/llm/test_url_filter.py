"""Test URL parsing and rule matching on known cases, and the model on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from swipewatch.llm import url_filter
from swipewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlSettings,
    fit_url_model,
    classify_urls,
    labels_from_rules,
)
from tests.llm.samples import table, with_extra_columns

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"
RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(ALLOW, "a.org", "/"),
    Rule(BLOCK, "org", "/ab"),
]
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.net/en/": ("", "", None, ALLOW),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://WWW.Example.NET/en/A?x=/b#c": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://internet/": ("internet", "/", None, ALLOW),
    "://net/\n://b/": ("net", "/\n://b/", "net/", BLOCK),
    "http://É.net:80#/en/": ("É.net:80", "", None, ALLOW),
    "http://a.org/abc": ("a.org", "/abc", "org/ab", BLOCK),
}


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    topics = {
        BLOCK: ("casino", "pills", "jackpot"),
        ALLOW: ("library", "science", "recipes"),
    }
    for verdict in rng.choices(list(topics), k=count):
        topic = rng.choice(topics[verdict])
        filler = "".join(rng.choices("bcdfghklm", k=6))
        yield rng.choice(
            [
                f"http://{topic}{filler}.test/",
                f"https://{filler}.test/best-{topic}/{filler}",
            ]
        ), verdict


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages_df = with_extra_columns(
        table(spark, PAGES, enumerate(CASES)), "host", "page", "Verdict"
    )
    classified_df = classify_urls(pages_df, RULES, None)
    assert classified_df.columns == [
        "page_id",
        "url",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
    ]
    assert {row.url: row[3:7] for row in classified_df.collect()} == CASES
    assert dict(labels_from_rules(pages_df, RULES).collect()) == {
        url: case[3] for url, case in CASES.items() if case[2]
    }


def test_model_classifies_holdout_urls_and_rules_take_precedence(spark):
    # After an Observation is used, Spark cannot serialize task closures that reference the session.
    spark.range(1).observe(Observation(), F.count(F.lit(1))).collect()
    training_rows = [
        *generate_labelled_urls(0, 600),
        (None, BLOCK),
        ("http://x/", None),
        *[("http://same.test/", ALLOW)] * 300,
    ]
    model = fit_url_model(
        with_extra_columns(table(spark, LABELLED, training_rows), "label"),
        UrlSettings(max_examples=400),
    )
    assert (
        url_filter.training_sample(table(spark, LABELLED, training_rows), 400)
        .distinct()
        .count()
        == 400
    )

    holdout = dict(generate_labelled_urls(1, 300)) | {
        "http://casino.example.net/en/jackpot": ALLOW
    }
    urls = [*holdout, *holdout, None, "http://long.test/" + "ab/" * 50_000]
    pages_df = with_extra_columns(
        table(spark, PAGES, enumerate(urls)), "features", "ngrams", "probability"
    )
    classified = classify_urls(pages_df, RULES, model).collect()
    assert len(classified) == len(urls) and all(
        0 <= row.block_probability <= 1 for row in classified
    )
    assert {row.url: row.verdict for row in classified if row.url in holdout} == holdout
    assert {(row.features, row.probability) for row in classified} == {
        ("extra", "extra")
    }
    assert classify_urls(table(spark, PAGES, []), RULES, model).isEmpty()


@pytest.mark.parametrize(
    ("verdicts", "expected"), [([], ALLOW), ([ALLOW], ALLOW), ([BLOCK, BLOCK], BLOCK)]
)
def test_fewer_than_two_classes_yield_constant_verdict(spark, verdicts, expected):
    training_rows = [
        (f"http://{n}.test/", verdict) for n, verdict in enumerate(verdicts)
    ]
    model = fit_url_model(table(spark, LABELLED, training_rows))
    assert (
        classify_urls(table(spark, PAGES, [(None, "http://other.test/")]), [], model)
        .first()
        .verdict
        == expected
    )
