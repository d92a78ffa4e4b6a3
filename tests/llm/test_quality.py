import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import aggregate, assert_true, length, lit, md5, sequence

from playtrail.llm.cascade import Cascade, Rule, order_rules_by_cost
from playtrail.llm.quality import DEFAULT_RULES, drop_low_quality
from playtrail.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    numbered,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    write_corpus,
)

GOOD_TEXT = generate_text(1, 120)

# Synthetic low-quality texts, keyed by the rule expected to reject each one.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(2, 49),
    "repeated_phrases": f"{GOOD_TEXT} {'buy it now ' * 50}",
    "symbols": GOOD_TEXT.replace(" ", "## "),
    "capitals": GOOD_TEXT.upper(),
    "digits": " ".join(str(number) for number in range(1_000, 1_100)),
    "word_length": " ".join(word * 5 for word in GOOD_TEXT.split()),
    "duplicate_lines": GOOD_TEXT + "\nMenu" * 20,
    "insults": f"{GOOD_TEXT} you Idiots, you stupid lot",
}


def brute_force(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force(spark, samples, tmp_path):
    rng = random.Random(1)
    passage = generate_text(3, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *[
            "a a a",
            "a a a a",
            "a b c\na b c\n \n \na b c \n",
            "ab c d a bc d",
            generate_text(4, 50),
            generate_text(5, 60_000) * 2,
        ],
        *(
            f"{passage} {generate_text(6, n_filler_words)} {passage}"
            for n_filler_words in (49, 50)
        ),
        *("".join(rng.choices("ab#  \n\t", k=300)) for _ in range(30)),
        *(text for _, text in sample_rows(samples)),
    ]
    rows = [*numbered(texts), (None, GOOD_TEXT), (1, GOOD_TEXT), (1, GOOD_TEXT)]
    result = collect_sorted_tuples(
        quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row[:-1] for row in result] == sort_nulls_last(
        brute_force(*row) for row in rows
    )
    assert [row[:1] for row in result if row[-1]] == collect_sorted_tuples(
        drop_low_quality(documents(spark, rows)), "doc_id"
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    docs_df = documents(
        spark,
        numbered(
            [
                *LOW_QUALITY_TEXTS.values(),
                None,
                GOOD_TEXT,
                f"{GOOD_TEXT} take out the trash",
            ]
        ),
    )
    marked_df = Cascade(DEFAULT_RULES).mark(docs_df)
    assert collect_sorted_tuples(marked_df, "doc_id", "rejected_by") == numbered(
        [*LOW_QUALITY_TEXTS, "few_words", None, None]
    )


def test_verdicts_match_sample_labels(spark, samples):
    labels = pq.read_table(samples / "sf0.01" / "labels.parquet").to_pylist()
    verdicts = {
        row.doc_id: row
        for row in quality_verdicts(spark, str(samples / "sf0.01")).collect()
    }
    assert not any(
        verdicts[label["doc_id"]].kept for label in labels if not label["quality"]
    )
    clean_rows = [
        verdicts[label["doc_id"]]
        for label in labels
        if label["quality"] and not label["toxic"]
    ]
    assert all(row.kept for row in clean_rows if not row.base_failed)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False,) * 4: 40,
    }
    assert order_rules_by_cost(outcome_counts, [2, 1, 1, 0.5]) == [1, 2, 3, 0]
    assert order_rules_by_cost({}, [3, 1, 2]) == [1, 2, 0]


def test_tuning_orders_cheap_rule_before_equivalent_expensive_rule(spark):
    def is_short_expensive(text):
        digest = aggregate(sequence(lit(1), lit(10_000)), text, lambda acc, _: md5(acc))
        return length(digest) > length(text)

    rules = [
        Rule("costly", is_short_expensive),
        Rule("idle", lambda text: lit(False)),
        Rule("cheap", lambda text: length(text) < 32),
    ]
    assert (
        Cascade.tuned(documents(spark, numbered(["short", GOOD_TEXT] * 50)), rules)
        .rules[0]
        .name
        == "cheap"
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = Rule("empty", lambda text: text == ""), Rule(
        "fails", lambda text: assert_true(text != "").isNotNull()
    )
    assert collect_sorted_tuples(
        Cascade(rules).keep(documents(spark, numbered(["", None, "text"])))
    ) == [(2, "text")]
