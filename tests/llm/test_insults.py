import random
from itertools import product

from playtrail.llm.cascade import Cascade
from playtrail.llm.documents import read_table
from playtrail.llm.insults import learn_insults
from playtrail.llm.quality import abuse_rule
from playtrail.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    collect_sorted_tuples,
    with_clashing_columns,
)

# The vocabulary is synthetic; "grmblé" and "zork" are placeholders for insults.
VOCABULARY = [
    "".join(letters) for letters in product("bcdfghjklm", "aeiou", "npqrstvwxy", "aeio")
]


def text(seed, words=60):
    return " ".join(random.Random(seed).sample(VOCABULARY, words))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def make_labelled_corpus(spark, clean, toxic):
    return documents(spark, numbered([*clean, *toxic])), labels(
        spark, numbered([0] * len(clean) + [1] * len(toxic))
    )


def test_learns_terms_frequent_in_toxic_and_rare_in_clean_texts(spark):
    clean = [*map(text, range(200)), "neutral", *EDGE_CASE_TEXTS]
    toxic = [
        *(f"{text(seed)} GRMBLÉ, neutral! Zork." for seed in range(200, 205)),
        *(f"{text(seed)} rare zork" for seed in range(205, 209)),
        *["copied"] * 9,
    ]
    docs, labels_df = make_labelled_corpus(spark, clean, toxic)
    noisy_labels = labels_df.union(labels_df).union(
        labels(spark, [(None, 1), (0, None), (len(clean), 0), (10**6, 1)])
    )
    assert learn_insults(with_clashing_columns(docs.union(docs)), noisy_labels) == [
        "zork",
        "grmblé",
    ]


def test_learns_no_terms_unless_both_classes_are_present(spark):
    texts = [f"{text(seed)} zork" for seed in range(30)]
    for clean, toxic in (([], []), (texts, []), ([], texts)):
        assert learn_insults(*make_labelled_corpus(spark, clean, toxic)) == []


def test_toxic_near_duplicates_do_not_inflate_false_positives(spark):
    near_duplicates = [f"{text(0, 300)} {i}" for i in range(500)]
    learned_terms = learn_insults(
        *make_labelled_corpus(spark, [*map(text, range(1, 1001))], near_duplicates)
    )
    held_out_docs = documents(spark, numbered([*map(text, range(2000, 2500))]))
    assert Cascade((abuse_rule(learned_terms),)).keep(held_out_docs).count() >= 498


def test_learned_insults_detect_held_out_toxic_documents(spark, samples):
    docs, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rule = abuse_rule(learn_insults(docs, labels_df.filter("doc_id % 4 > 0")))
    predictions = Cascade((rule,)).mark(
        docs.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    )
    rejection_rates = dict(
        collect_sorted_tuples(
            predictions.selectExpr("toxic", "int(isnotnull(rejected_by)) AS hit")
            .groupBy("toxic")
            .avg("hit")
        )
    )
    assert rejection_rates[1] > 0.8 and rejection_rates[0] < 0.002


def test_uses_only_builtin_insults_without_labels(spark, tmp_path):
    texts = [f"{text(1)} zork zork", f"{text(2)} Morons, idiot!"]
    documents(spark, numbered(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(
        quality_verdicts(spark, str(tmp_path)), "doc_id", "kept"
    ) == [(0, True), (1, False)]
