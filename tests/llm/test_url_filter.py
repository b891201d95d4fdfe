import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_df,
    generate_words,
    get_physical_plan,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.boosted_trees import fit_boosted_trees
from tillroll.llm.url_filter import UrlRule, classify_urls, match_rules, train_url_model

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic (url, is_spam) pairs covering benign URLs and four spam patterns."""
    rng, urls = random.Random(seed), []
    for i in range(count):
        site, *words = generate_words(seed * count + i, 9)
        spam_urls = [
            f"http://{rng.getrandbits(64):x}.example/{rng.getrandbits(40)}",
            f"https://{site}.example/{'/'.join(words)}",
            f"https://{site}.example/go?{'&'.join(f'{word[:2]}=1' for word in words[:6])}",
            f"https://{site}.invalid/{words[0]}",
        ]
        benign_url = f"https://{site}.{rng.choice(['example', 'test'])}/{'/'.join(words[: i % 3])}"
        is_spam = rng.random() < 0.3
        urls.append(
            (
                rng.choice(spam_urls) if is_spam else benign_url + "?p=2" * (i % 2),
                is_spam,
            )
        )
    return urls


def test_match_rules_parses_host_and_path_and_picks_longest_match(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            True,
        ),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", True),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", False),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", False),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", False),
        "http://example.org?x=/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "a://com/fr/b://org/": ("com", "/fr/b://org/", "com/fr/", False),
        "://É.com/de/\n😀": ("É.com", "/de/\n😀", "com/de/", True),
        "http://telecom/de/": ("telecom", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual_df = match_rules(
        create_df(spark, enumerate(cases), PAGES_SCHEMA), jobs.URL_RULES
    ).drop("url")
    assert_same_rows(
        actual_df.collect(), [(n, *case) for n, case in enumerate(cases.values())]
    )


def test_model_detects_spam_in_unseen_urls_and_rules_override_it(spark, as_if_large):
    labelled_df = create_df(
        spark,
        [*generate_labelled_urls(1, 3000), (None, None), ("http://x.test/", None)],
        LABELLED_SCHEMA,
    )
    model = train_url_model(labelled_df, max_rows=1500)
    holdout = generate_labelled_urls(2, 800)
    pages_df = create_df(spark, enumerate(url for url, _ in holdout), PAGES_SCHEMA)
    classified_df = classify_urls(pages_df, [], model)
    assert (
        np.mean(
            [
                (row.verdict == "block") == holdout[row.page_id][1]
                for row in classified_df.collect()
            ]
        )
        > 0.98
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified_df))

    overridden_df = classify_urls(
        pages_df, [UrlRule(False, "invalid"), UrlRule(True, "test")], model
    ).dropna()
    assert set(overridden_df.select("rule", "verdict").collect()) == {
        ("invalid/", "allow"),
        ("test/", "block"),
    }


def test_boosting_learns_feature_interaction_with_calibrated_probabilities(spark):
    rng = np.random.default_rng(0)
    features = rng.random((8000, 2))
    true_probabilities = np.where(
        (features[:, 0] > 0.3) == (features[:, 1] > 0.6), 0.9, 0.2
    )
    model = fit_boosted_trees(
        ["x", "y"], features, rng.random(8000) < true_probabilities
    )
    grid_df = create_df(
        spark,
        product(np.linspace(0.025, 0.975, 20).tolist(), repeat=2),
        "x double, y double",
    )
    actual_df = grid_df.groupBy((col("x") > 0.3) == (col("y") > 0.6)).agg(
        F.round(avg(model.probability()), 1)
    )
    assert dict(actual_df.collect()) == {True: 0.9, False: 0.2}


def test_edge_case_urls_are_allowed_with_empty_training_set(spark):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "://"),
        (3, "http://x.test/" + "é1/" * 30_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "host", "rule", "entropy", "blocked"
    )
    actual_df = classify_urls(
        pages_df, jobs.URL_RULES, train_url_model(create_df(spark, [], LABELLED_SCHEMA))
    )
    assert_same_rows(
        actual_df.select("page_id", "verdict", "block_probability").collect(),
        [(i, "allow", 0.5) for i, _ in rows],
    )


def test_model_matches_rules_on_holdout_urls(spark):
    rng = random.Random(0)
    hosts = (
        f"{name}.example.{rng.choice(['com', 'org'])}"
        for name in generate_words(1, 2000)
    )
    urls = (
        f"https://{host}/{rng.choice(['de', 'fr', 'es'])}/{rng.randrange(999)}"
        for host in hosts
    )
    labelled_df = match_rules(
        create_df(spark, enumerate(urls), PAGES_SCHEMA), jobs.URL_RULES
    ).dropna()
    scored_df = train_url_model(labelled_df.where("page_id < 1000")).score(
        labelled_df.where("page_id >= 1000")
    )
    assert all(
        (row.block_probability > 0.5) == row.blocked for row in scored_df.collect()
    )


def test_boosting_stops_early_on_random_labels():
    rng = np.random.default_rng(0)
    assert (
        len(
            fit_boosted_trees(
                "abcde", rng.random((3000, 5)), rng.random(3000) < 0.4
            ).trees
        )
        < 5
    )


def test_job_classifies_every_page_deterministically(spark, sample_shop):
    first_run, second_run = (
        jobs.url_verdicts(spark, sample_shop).collect() for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert len(first_run) == jobs.read_table(spark, sample_shop, "pages").count()
    assert {row.verdict for row in first_run} == {"allow", "block"}
