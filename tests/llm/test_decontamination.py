import hashlib
import re

import duckdb
import pytest

from playtrail.llm.decontamination import Decontaminator
from playtrail.llm.queries import benchmark_contamination
from playtrail.plain_sql import render_plain_sql
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_table,
    documents,
    sort_nulls_last,
    numbered,
    generate_text,
    collect_sorted_tuples,
    write_corpus,
)

QUESTION = "Which of these twelve made up words comes last in the list"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"Say: {QUESTION}"),
    (3, "Café no. 5?"),
    (3, "ha ha"),
    (4, "?!"),
    (5, None),
    (None, "orphan"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"So, {QUESTION.upper().replace(' ', ' -- ')}!",
    " ".join(QUESTION.split()[:9]),
    f"x{QUESTION}s",
    "CAFÉ no 5, but café NO_5",
    "ha ha ha haha ha",
    "an orphan",
    generate_text(1, 100_000) + f" {QUESTION}",
]


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(doc_id, text):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in BENCHMARK_ITEMS if words(item)
    ):
        n = min(len(item_words), 10)
        ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + n] in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        len(ids),
        hashlib.sha256(",".join(ids).encode()).hexdigest(),
        bool(matched_positions),
    )


def make_decontaminator(spark, **options):
    return Decontaminator(
        spark.createDataFrame(as_table("benchmark", BENCHMARK_ITEMS)), **options
    )


def test_edge_case_rows_match_brute_force(spark, tmp_path):
    rows = [*numbered(TEXTS), (None, QUESTION), (7, "ha ha"), (7, "ha ha")]
    result = benchmark_contamination(
        spark, write_corpus(tmp_path, documents=rows, benchmark=BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(result) == sort_nulls_last(
        brute_force(*row) for row in rows
    )


def test_sample_results_match_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
        expected = connection.sql(
            render_plain_sql("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, str(data_dir)).toArrow(), expected)


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 «x» Café,  NO 5 ... and HA-HA!"
    [row] = make_decontaminator(spark).mark(documents(spark, [(1, text)])).collect()
    assert [text[start:end] for start, end in row.spans] == ["Café,  NO 5", "HA-HA"]


def test_splitting_benchmark_across_automata_preserves_results(spark):
    docs = documents(spark, numbered(TEXTS[:-1]) * 2)
    assert collect_sorted_tuples(
        make_decontaminator(spark, max_pattern_bytes=150).mark(docs)
    ) == collect_sorted_tuples(make_decontaminator(spark).mark(docs))


def test_ngrams_are_built_separately_for_each_column(spark):
    items = spark.sql(
        "SELECT 1L AS item_id, 'who made it' AS question, 'the baker' AS answer"
    )
    docs = documents(spark, numbered(["ask the baker", "made it the", "Who made it?"]))
    assert collect_sorted_tuples(
        Decontaminator(items, ["question", "answer"]).drop_contaminated(docs)
    ) == [(1, "made it the")]


@pytest.mark.parametrize("items", [[], [(1, None), (2, "...")]])
def test_benchmark_without_words_flags_no_documents(spark, tmp_path, items):
    result = benchmark_contamination(
        spark, write_corpus(tmp_path, documents=[(1, "some words")], benchmark=items)
    )
    assert collect_sorted_tuples(result, "n_words", "contaminated") == [(2, False)]
