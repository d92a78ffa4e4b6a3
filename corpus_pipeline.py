"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the input tables, and processes the full output
of the previous stage. Every stage except the last preserves its input columns, including any beyond ``doc_id`` and
``text``. Empty input produces empty output. Each stage's output is materialized in the shared checkpoint directory,
so losing an executor requires recomputing at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from playtrail.llm.decontamination import Decontaminator
from playtrail.llm.documents import read_table
from playtrail.llm.line_dedup import remove_repeated_lines
from playtrail.llm.near_duplicates import drop_near_duplicates
from playtrail.llm.packing import assemble_sequences
from playtrail.llm.quality import BASE_RULES, drop_low_quality
from playtrail.llm.queries import (
    SEQUENCE_LENGTH,
    build_content_rules,
    build_training_pieces,
)
from playtrail.session import build_session
from playtrail.storage.scratch import materialize_steps


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text. Duplicate rows are kept."""
    return drop_low_quality(docs, BASE_RULES + build_content_rules(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. All others are unchanged, including null texts and duplicate rows.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("removed_runs") == 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    return cleaned.filter(is_unchanged | col("text").rlike(r"\S")).select(
        *(expr.alias(name) for name, expr in columns.items())
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the first of each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into pieces of 2048-token sequences. Null text yields only the end token."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the pieces of the packed sequences."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as padded training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, benchmark.parquet and any labels.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="token id that fills the last sequence"
    )
    args = parser.parse_args()
    pieces = run(build_session(), args.data_dir)
    assemble_sequences(pieces, SEQUENCE_LENGTH, args.pad_id).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
