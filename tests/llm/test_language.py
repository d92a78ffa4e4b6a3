import random
import zlib

import pyarrow.parquet as pq
import pytest

from playtrail.llm.language import LanguageFilters
from playtrail.llm.queries import language_predictions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_table,
    documents,
    numbered,
    collect_sorted_tuples,
    write_corpus,
)

# Synthetic languages with distinct alphabets. There are ten so that the language bitmask needs more than one byte.
ALPHABETS = dict(
    enumerate(
        "abcde defgh ghijk jklmn mnopq pqrst stuvw абвгд αβγδε 日本語漢字".split()
    )
)


def generate_phrase(alphabet, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def fit(spark, rows, **options):
    return LanguageFilters.fit(
        spark.createDataFrame(as_table("documents", rows)), **options
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang_id, generate_phrase(alphabet, 2_000, 1), f"l{lang_id}")
        for lang_id, alphabet in ALPHABETS.items()
    ]
    return fit(
        spark,
        [*rows, (None, None, "silent"), (20, "123", "digits"), (21, "xyz xyz", None)],
    )


def test_predicts_language_of_held_out_documents(spark, samples):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    }
    rows = language_predictions(spark, str(samples / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    rows = [
        (i, "same words", "hidden" if zlib.crc32(str(i).encode()) % 3 == 1 else "seen")
        for i in range(20)
    ]
    result = language_predictions(
        spark, write_corpus(tmp_path, documents=[*rows, (None, "same", None)])
    )
    assert set(collect_sorted_tuples(result, "held_out", "lang_pred")) == {
        (False, "seen"),
        (True, "seen"),
    }


def test_each_language_uses_a_distinct_mask_bit(spark, filters):
    assert filters.languages == tuple(f"l{lang_id}" for lang_id in ALPHABETS)
    docs = documents(
        spark,
        [
            (lang_id, generate_phrase(alphabet, 8, 2).upper())
            for lang_id, alphabet in ALPHABETS.items()
        ]
        * 2,
    )
    assert collect_sorted_tuples(
        filters.predict(docs), "doc_id", "lang_pred"
    ) == sorted([(lang_id, f"l{lang_id}") for lang_id in ALPHABETS] * 2)


def test_prediction_uses_full_text(spark, filters):
    text = f"{generate_phrase(ALPHABETS[0], 40_000, 3)} {generate_phrase(ALPHABETS[7], 60_000, 3)}"
    [(language, score)] = collect_sorted_tuples(
        filters.predict(documents(spark, [(1, text)])), "lang_pred", "score"
    )
    assert (language, score) == ("l7", pytest.approx(0.6, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, filters):
    texts = [*EDGE_CASE_TEXTS, "12 ½ 😀 \u0301", "ẞ"]
    for _, text, language, score in collect_sorted_tuples(
        filters.predict(documents(spark, numbered(texts)))
    ):
        assert (
            language in filters.languages
            if any(map(str.isalpha, text or ""))
            else (language, score) == ("und", 0)
        )


def test_ties_resolve_to_first_language_and_empty_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "word")])
    assert collect_sorted_tuples(
        fit(spark, [(1, "word", "b"), (2, "word", "a")]).predict(docs),
        "lang_pred",
        "score",
    ) == [("a", 1.0)]
    assert collect_sorted_tuples(
        fit(spark, []).predict(docs), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_prediction_corrects_for_saturated_filter_false_positives(spark):
    rows = [
        (1, generate_phrase("abcdefghijklmnop", 300, 1), "crowded"),
        (2, generate_phrase("xy", 300, 1), "sparse"),
    ]
    small_filters = fit(spark, rows, slot_bits=11)
    assert small_filters.false_positive_rates()[0] > 0.5
    text = f"{generate_phrase('xy', 300, 2)} {generate_phrase('абвгдежзиклмнопрстуф', 700, 2)}"
    assert collect_sorted_tuples(
        small_filters.predict(documents(spark, [(1, text)])), "lang_pred"
    ) == [("sparse",)]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit(spark, [(i, "word", str(i)) for i in range(3)], max_languages=2)
