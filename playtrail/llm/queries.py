"""Queries that run each operator on a full table with production settings and return one verifiable row per result.

``data_dir`` contains the ``documents``, ``benchmark``, ``labels`` and ``pages`` tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from playtrail.llm import quality
from playtrail.llm.cascade import Cascade, Rule
from playtrail.llm.decontamination import Decontaminator
from playtrail.llm.documents import has_table, read_table, sanitized_text
from playtrail.llm.insults import learn_insults
from playtrail.llm.language import LanguageFilters
from playtrail.llm.line_dedup import remove_repeated_lines
from playtrail.llm.minhash import Similarity
from playtrail.llm.near_duplicates import find_near_duplicates
from playtrail.llm.packing import pack_documents
from playtrail.llm.personal_data import BASE_RECOGNIZERS, annotate_pii
from playtrail.llm.suffix_dedup import remove_repeated_strings
from playtrail.llm.token_counts import count_tokens
from playtrail.llm.tokenization import load_tokenizer, tokenizer_path
from playtrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    has_unwanted_host,
    classify_urls,
    mine_rules,
    url_path,
)
from playtrail.operators.joins import skew_join

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

LISTED_URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    return decontaminator.mark(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (80% Jaccard similarity on word bigrams) and ``kept`` flag."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=2)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences and a checksum of its token ids."""
    return build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return the pieces with their ``ids`` and CRC32 checksums."""
    tokenizer = load_tokenizer(
        docs.sparkSession, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_documents(docs, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1024-token context limit."""
    tokenizer = load_tokenizer(spark, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the data. A null ``doc_id`` is not held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    filters = LanguageFilters.fit(docs.filter(~held_out))
    return filters.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the content rule cascade."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", sanitized_text().alias("text")
    )
    text = col("text")
    passes_content_rules = (
        Cascade.tuned(docs, build_content_rules(spark, data_dir))
        .first_rejection(text)
        .isNull()
    )
    return (
        docs.withColumn("words", quality.words(text))
        .withColumns(
            {
                "n_words": size("words").cast("bigint"),
                "word_chars": quality.word_chars(text),
                "n_symbols": quality.symbol_count(text),
                "n_dup_lines": quality.duplicate_line_count(text),
                "n_repeat_words": quality.repeated_word_count(col("words")),
            }
        )
        .withColumn(
            "base_failed",
            quality.fails_base_rules(col("n_words"), col("n_repeat_words")),
        )
        .withColumn(
            "kept", when(col("base_failed"), False).otherwise(passes_content_rules)
        )
        .drop("text", "words")
    )


def build_content_rules(spark: SparkSession, data_dir: str) -> tuple[Rule, ...]:
    """Return the style rules and the abuse rule, including insults learned from ``labels`` if that table exists."""
    learned_insults = []
    if has_table(spark, data_dir, "labels"):
        learned_insults = learn_insults(
            read_table(spark, data_dir, "documents"),
            read_table(spark, data_dir, "labels"),
        )
    return (*quality.STYLE_RULES, quality.abuse_rule(learned_insults))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each document's text and removal counts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", length("text").alias("chars")
    )
    return remove_repeated_lines(docs).select(
        "doc_id",
        size("removed_runs").cast("bigint").alias("n_removed_runs"),
        _total_length("removed_runs").alias("n_removed_lines"),
        coalesce(col("chars") - length("text"), lit(0))
        .cast("bigint")
        .alias("n_removed_chars"),
        "text",
    )


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        _total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans of all kinds, plus counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return annotate_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked using the listed rules, falling back to rules mined from labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(label_urls(pages, read_table(spark, data_dir, "labels")))
    return classify_urls(pages, LISTED_URL_RULES, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``url`` with a ``blocked`` label, which is null when unknown.

    Pages are joined to the document-level ``labels`` using the last number in the URL path as ``doc_id``. A page is
    blocked if its document is low quality or toxic, or if its hostname indicates an unwanted site category.
    """
    is_unwanted = (col("quality") == 0) | (col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_unwanted).alias("unwanted"))
    url = col("url")
    pages_with_doc_id = pages.select(
        "url",
        regexp_extract(url_path(url), "(?<![0-9])([0-9]++)[^0-9]*+$", 1)
        .try_cast("bigint")
        .alias("doc_id"),
    )
    return skew_join(pages_with_doc_id, doc_labels, ["doc_id"], "left").select(
        "url", (has_unwanted_host(url) | col("unwanted")).alias("blocked")
    )


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
