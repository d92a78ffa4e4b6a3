"""Tests for the pipeline stages and the behaviour shared by all operators."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from playtrail.llm import queries
from playtrail.llm.decontamination import Decontaminator
from playtrail.llm.documents import read_table
from playtrail.llm.language import LanguageFilters
from playtrail.llm.line_dedup import remove_repeated_lines
from playtrail.llm.personal_data import mask_personal_data
from playtrail.llm.suffix_dedup import remove_repeated_strings
from playtrail.llm.token_counts import count_tokens
from playtrail.llm.tokenization import load_tokenizer, tokenizer_path
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    numbered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
    write_corpus,
)

pytestmark = pytest.mark.slow

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = [
    *numbered(EDGE_CASE_TEXTS),
    (None, generate_text(1, 60)),
    *[(20, generate_text(2, 60))] * 2,
    (20, generate_text(3, 30_000)),
]

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.packed_pieces,
        queries.token_counts,
        queries.language_predictions,
        queries.quality_verdicts,
        queries.deduplicated_lines,
        queries.deduplicated_strings,
        queries.personal_data_spans,
        queries.url_verdicts,
        corpus_pipeline.run,
    )
}

ANNOTATORS = {
    "contamination": lambda docs: Decontaminator(
        docs.withColumn("item_id", lit(1)).filter("doc_id = 4")
    ).mark(docs),
    "language": lambda docs: LanguageFilters.fit(
        docs.withColumn("lang", lit("xx"))
    ).predict(docs),
    "lines": remove_repeated_lines,
    "strings": remove_repeated_strings,
    "masking": mask_personal_data,
}


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_text = generate_text(1, 300)
    benchmark_text = generate_text(2, 12)
    footer = "\nA footer that every page carries."
    texts = [
        clean_text + footer,
        "too short",
        clean_text + footer,
        clean_text.replace("\n", " ") + " and a few more words",
        f"{generate_text(3, 100)} {benchmark_text}",
        generate_text(4, 100) + footer,
    ]
    data_dir = write_corpus(
        tmp_path, documents=numbered(texts), benchmark=[(1, benchmark_text)]
    )
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_chars", length("text").cast("bigint")
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[name] = [
            doc_id for doc_id, in collect_sorted_tuples(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [0, 2, 3, 4, 5],
        "line_dedup": [0, 3, 4, 5],
        "near_dedup": [0, 4, 5],
        "decontamination": [0, 5],
    }
    assert collect_sorted_tuples(docs, "doc_id", "text", "n_chars") == [
        (0, texts[0], len(texts[0])),
        (5, generate_text(4, 100), len(generate_text(4, 100))),
    ]
    end_to_end = corpus_pipeline.run(spark, data_dir)
    by_stage = corpus_pipeline.packing(spark, docs, data_dir)
    assert set(collect_sorted_tuples(end_to_end, "doc_id", "doc_tokens")) == set(
        collect_sorted_tuples(by_stage, "doc_id", "doc_tokens")
    )


@pytest.fixture(scope="module")
def no_tables(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="module")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "n_chars", lit(None).cast("bigint")
    )


@pytest.fixture(scope="module")
def on_empty(ahead, spark, no_tables):
    return ahead(
        "test_empty_tables_give_empty_results",
        lambda name: QUERIES[name](spark, no_tables).collect(),
    )


@pytest.fixture(scope="module")
def staged(ahead, spark, odd_docs, no_tables):
    return ahead(
        "test_a_stage_takes_odd_rows_and_columns",
        lambda name: STAGES[name](spark, odd_docs, no_tables),
    )


@pytest.fixture(scope="module")
def annotated(ahead, odd_docs):
    return ahead(
        "test_an_operator_passes_other_columns_through",
        lambda name: ANNOTATORS[name](odd_docs),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_empty_results(on_empty, name):
    assert on_empty[name].result() == []


@pytest.mark.parametrize("name", STAGES)
def test_a_stage_takes_odd_rows_and_columns(staged, odd_docs, name):
    result = staged[name].result()
    if name == "packing":
        assert collect_sorted_tuples(
            result.filter("start = 0"), "doc_id"
        ) == collect_sorted_tuples(odd_docs, "doc_id")
        return
    expected = {
        "quality_rules": EDGE_CASE_ROWS[len(EDGE_CASE_TEXTS) :],
        "near_dedup": set(EDGE_CASE_ROWS),
    }.get(name, EDGE_CASE_ROWS)
    assert result.dtypes == odd_docs.dtypes
    assert collect_sorted_tuples(result) == [
        (*row, *CLASHING_COLUMNS, None) for row in sort_nulls_last(expected)
    ]


@pytest.mark.parametrize("name", ANNOTATORS)
def test_an_operator_passes_other_columns_through(annotated, odd_docs, name):
    passthrough_columns = [
        column
        for column in odd_docs.columns
        if (name, column) != ("contamination", "spans")
    ]
    assert collect_sorted_tuples(
        annotated[name].result(), *passthrough_columns
    ) == collect_sorted_tuples(odd_docs, *passthrough_columns)


def test_token_counts_ignore_other_columns(spark, odd_docs):
    tokenizer = load_tokenizer(spark, tokenizer_path(queries.COUNTING_TOKENIZER))
    assert collect_sorted_tuples(
        count_tokens(odd_docs, tokenizer), "doc_id"
    ) == collect_sorted_tuples(odd_docs, "doc_id")


@pytest.mark.parametrize("name", ["quality_verdicts", "personal_data_spans"])
def test_row_wise_native_operators_avoid_shuffles_and_python_udfs(spark, samples, name):
    plan = (
        QUERIES[name](spark, str(samples / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
