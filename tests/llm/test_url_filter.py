"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from playtrail.llm.queries import label_urls, url_verdicts
from playtrail.llm.url_filter import ALLOW, ListedRule, classify_urls, mine_rules
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    as_table,
    sort_nulls_last,
    numbered,
    collect_sorted_tuples,
    with_clashing_columns,
    write_corpus,
)

pytestmark = pytest.mark.slow

LISTED_URLS = {
    "http://Example.NET/en/a?x=/de/#y": (
        "example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://m.example.net/EN/": ("m.example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "ftp://a.b.example.com/de/x\ny": (
        "a.b.example.com",
        "/de/x\ny",
        "example.com/de/",
        "block",
    ),
    "://É.ORG/fr/http://other.net/": (
        "É.org",
        "/fr/http://other.net/",
        "org/fr/",
        "allow",
    ),
    "http://long.example/"
    + "ab/" * 50_000: ("long.example", "/" + "ab/" * 50_000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

WORDS = [first + second for first in "abcdefgh" for second in "abcdefgh"]


def labelled_paths(spark, paths):
    """Build a DataFrame with one unique URL per (path words, blocked label) pair."""
    urls = [f"x:///{'/'.join(words)}/{i}" for i, (words, _) in enumerate(paths)]
    return spark.createDataFrame(
        pa.table({"url": urls, "blocked": [blocked for _, blocked in paths]})
    )


def path_rule(words, support, confidence):
    return [f"path:{word}" for word in words], support, confidence


def rules_by_brute_force(paths, min_support, min_confidence):
    url_counts, support = Counter(), Counter()
    for words, blocked in paths:
        itemsets = [
            frozenset(itemset)
            for size in range(len(words))
            for itemset in combinations(words, size + 1)
        ]
        url_counts.update(itemsets)
        support.update(itemsets if blocked else [])
    candidates = [
        itemset
        for itemset, count in support.items()
        if count >= min_support and count / url_counts[itemset] >= min_confidence
    ]
    sort_keys = {
        word: (count, word) for (word, *rest), count in url_counts.items() if not rest
    }
    return sorted(
        path_rule(
            sorted(itemset, key=sort_keys.get),
            support[itemset],
            support[itemset] / url_counts[itemset],
        )
        for itemset in candidates
        if not any(other < itemset for other in candidates)
    )


@pytest.fixture(scope="module")
def mined(spark):
    # "free" and "prize" only predict a blocked URL together, while "scam" is sufficient on its own.
    label_counts = {
        "free.test/prize": (20, 0),
        "free.test/news": (0, 30),
        "shop.test/prize": (0, 30),
        "scam.test/news": (19, 1),
    }
    label_counts |= {"rare.test/news": (3, 0), "mixed.test/news": (10, 10)}
    rows = [
        (f"http://{site}/{i}", i < n_blocked)
        for site, (n_blocked, n_allowed) in label_counts.items()
        for i in range(n_blocked + n_allowed)
    ]
    urls, blocked = zip(
        *rows,
        *[("http://rare.test/news/0", True)] * 9,
        (None, True),
        ("http://scam.test/x", None),
    )
    return mine_rules(
        spark.createDataFrame(pa.table({"url": urls, "blocked": blocked}))
    )


def test_longest_matching_listed_rule_takes_precedence(spark, tmp_path):
    rows = [*numbered(LISTED_URLS), *[(None, "http://net/")] * 2]
    result_df = url_verdicts(spark, write_corpus(tmp_path, pages=rows)).drop(
        "mined_rule"
    )
    assert collect_sorted_tuples(result_df) == sort_nulls_last(
        (page_id, *LISTED_URLS[url]) for page_id, url in rows
    )


def test_mines_only_minimal_rules_meeting_support_and_confidence(mined):
    assert collect_sorted_tuples(mined) == [
        (["host:free", "path:prize"], 20, 1.0),
        (["host:scam"], 19, 0.95),
    ]


def test_mined_rules_classify_unseen_urls_when_no_listed_rule_matches(spark, mined):
    urls = [
        "http://FREE.other/big/prize",
        "http://prize.test/free",
        "http://scam.free.x/prize",
        "http://scam.edu/",
        None,
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(
            as_table("pages", [*numbered(urls), *[(None, "x://scam")] * 2])
        )
    )
    classified_df = classify_urls(pages_df, [ListedRule(ALLOW, "edu")], mined)
    assert collect_sorted_tuples(classified_df, "page_id", "verdict", "mined_rule") == [
        (0, "block", "host:free path:prize"),
        (1, "allow", None),
        (2, "block", "host:free path:prize"),
        (3, "allow", "host:scam"),
        (4, "allow", None),
        *[(None, "block", "host:scam")] * 2,
    ]
    assert set(collect_sorted_tuples(classified_df, *CLASHING_COLUMNS)) == {
        tuple(CLASHING_COLUMNS)
    }


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(WORDS)
    labelled_df = spark.range(40).selectExpr(
        f"concat('x://h/', if(id < 20, '{path}', ''), id) AS url", "id < 20 AS blocked"
    )
    assert collect_sorted_tuples(mine_rules(labelled_df)) == [
        path_rule([word], 20, 1.0) for word in WORDS
    ]


def test_mines_pair_of_low_confidence_tokens_from_long_urls(spark):
    paths = [([*WORDS, "free", "prize"], True)] * 20 + [
        (["free"], False),
        (["prize"], False),
    ] * 30
    rules_df = mine_rules(labelled_paths(spark, paths))
    expected = [
        path_rule(words, 20, 1.0)
        for words in [*combinations(WORDS, 1), ("free", "prize")]
    ]
    assert sorted(collect_sorted_tuples(rules_df)) == sorted(expected)
    pages_df = spark.createDataFrame(
        as_table("pages", numbered(["x://new/prize/free", "x://new/free"]))
    )
    assert collect_sorted_tuples(
        classify_urls(pages_df, [], rules_df), "page_id", "verdict"
    ) == [(0, "block"), (1, "allow")]


def test_mines_all_pairs_of_shared_low_confidence_tokens(spark):
    paths = [(WORDS, True)] * 20 + [([word], False) for word in WORDS] * 5
    rules_df = mine_rules(labelled_paths(spark, paths))
    assert sorted(collect_sorted_tuples(rules_df)) == [
        path_rule(pair, 20, 1.0) for pair in combinations(WORDS, 2)
    ]


def test_tokens_that_always_co_occur_get_separate_rules(spark):
    groups = WORDS[:20], WORDS[20:30], WORDS[30:33]
    paths = [(WORDS[:33], True)] * 20 + [
        (left + right, False) for left, right in combinations(groups, 2)
    ] * 5
    rules_df = mine_rules(labelled_paths(spark, paths))
    assert sorted(collect_sorted_tuples(rules_df)) == [
        path_rule(words, 20, 1.0) for words in product(*groups)
    ]


def test_rule_length_is_not_capped(spark):
    paths = [(WORDS[:8], True)] * 20 + [
        (words, False) for words in combinations(WORDS[:8], 7)
    ] * 5
    assert collect_sorted_tuples(mine_rules(labelled_paths(spark, paths))) == [
        path_rule(WORDS[:8], 20, 1.0)
    ]


@pytest.mark.parametrize("seed, min_confidence", [(1, 0.9), (2, 0.7)])
def test_mined_rules_match_brute_force(shuffling_spark, seed, min_confidence):
    rng = random.Random(seed)
    groups = [WORDS[:2], WORDS[2:4], *combinations(WORDS[4:11], 1)]
    word_lists = [
        [word for group in groups if rng.random() < 0.65 for word in group]
        for _ in range(200)
    ]
    paths = [
        (words, rng.random() < (0.95 if len(words) > 7 else 0.3))
        for words in word_lists
    ]
    expected = rules_by_brute_force(paths, 10, min_confidence)
    rules_df = mine_rules(
        labelled_paths(shuffling_spark, paths), min_confidence=min_confidence
    )
    assert expected and sorted(collect_sorted_tuples(rules_df)) == expected


def test_pages_inherit_label_from_document_or_host(spark):
    urls = [
        "http://a.test/9/en/1.html?p=2",
        "http://a.test/2/",
        "http://a.test/3",
        "http://a.test/4",
        "http://casino.test/3",
    ]
    pages_df = spark.createDataFrame(as_table("pages", numbered(urls)))
    labels_df = spark.createDataFrame(
        as_table(
            "labels", [(1, 0, 0), (2, None, 1), (2, 1, 0), (3, 1, 0), (None, 0, 1)]
        )
    )
    assert dict(label_urls(pages_df, labels_df).collect()) == dict(
        zip(urls, [True, True, False, None, True])
    )
