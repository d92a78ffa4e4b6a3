"""Small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "İSTANBUL ǅ ΣΟΦΟΣ Straße ÉCOLE e\u0301 J\u030c =\u0338",
    "no\u00a0break\u2003em\u3000wide\u0085next\x1cfile \u00a0 end\u00a0",
    "日本語のテキスト。한국어 \u1100\u1161 😀👩‍👩‍👧 ٣٤ ½ \U0001e4d0\U00031350",
    "it's  we'll\n\n'tis don't 'S !'s '' x'llama   ",
    "a <|endoftext|>  <|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.<|endoftext",
    "|> nul\x00byte \ufeff \ufffd 12,345.67 a.b,c... e.g.,",
]

# Intermediate column names used by the operators, which may collide with input columns.
CLASHING_COLUMNS = "id digest row result record _result found node start end spans bytes part rank line words token".split()


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate text from random synthetic words, with very few repeated bigrams."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su tar ven pol dri ósk".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def numbered(texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        as_table("documents", rows).select(["doc_id", "text"])
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def as_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as two Parquet files. Omitted tables are written empty."""
    for name in COLUMNS:
        table = as_table(name, tables.get(name, ()))
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for index, part in enumerate(
            (table[: len(table) // 2], table[len(table) // 2 :])
        ):
            pq.write_table(part, data_dir / f"{name}.parquet" / f"part-{index}.parquet")
    return str(data_dir)


def sample_rows(
    samples_dir: Path, table: str = "documents", size: str = "sf0.001"
) -> list[tuple]:
    """Return the first two columns of a sample table as row tuples."""
    first, second, *_ = pq.read_table(samples_dir / size / f"{table}.parquet").columns
    return list(zip(first.to_pylist(), second.to_pylist()))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_nulls_last(map(tuple, df.select(*columns or "*").collect()))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
