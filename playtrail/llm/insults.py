"""The words that the quality rule against abuse counts: a fixed English list, and more learned from labels.

A term is a run of letters in lower case. Only built-in operators are used.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    lower,
    size,
    split,
    xxhash64,
)

from playtrail.llm.documents import sanitized_text
from playtrail.storage.scratch import materialize, scratch_scope

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag "
    "stupid trash worthless"
).split()


def insult_count(text: Column, learned: Collection[str] = ()) -> Column:
    """How many terms of ``text`` are listed insults, their plurals or among the ``learned`` ones."""
    known = sorted({*INSULTS, *(f"{insult}s" for insult in INSULTS), *learned})
    return size(F.filter(_terms(text), lambda term: term.isin(known)))


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    min_texts: int = 5,
    min_precision: float = 0.9,
    max_clean_share: float = 0.05,
) -> list[str]:
    """The terms that mark toxic texts in any language, the most telling first.

    They are learned from at most ``sample_rows`` ids of ``labels`` (``doc_id``, ``toxic``), chosen by hash. A term
    needs ``min_texts`` toxic texts, which must be ``min_precision`` of all that hold it. Near copies of one toxic
    text lend those figures to all its words, so the list ends where more than ``max_clean_share`` of the clean texts
    could hold one of its terms. Each term counts as if one more clean text held it, which also bounds the list.

    Equal texts count once, as toxic if any label says so. Null ids, texts and labels teach nothing, other columns
    are ignored, and the list is empty unless there are both toxic and clean texts.
    """
    chosen = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("is_toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(chosen), "doc_id"
    )
    toxic, clean = col("toxic"), col("clean")
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            labelled.groupBy("text").agg(F.max("is_toxic").alias("is_toxic"))
        )
        allowance = int(
            max_clean_share * min(sample.filter("NOT is_toxic").count(), sample_rows)
        )
        ranked = (
            sample.select(
                "is_toxic", explode(array_distinct(_terms(col("text")))).alias("term")
            )
            .filter("term != ''")
            .groupBy("term")
            .agg(
                count_if("is_toxic").alias("toxic"),
                count_if(~col("is_toxic")).alias("clean"),
            )
            .filter((toxic >= min_texts) & (toxic >= min_precision * (toxic + clean)))
            .orderBy((toxic / (clean + 1)).desc(), "term")
            .take(allowance)
        )
    exposures = accumulate(row.clean + 1 for row in ranked)
    return [
        row.term for row, exposure in zip(ranked, exposures) if exposure <= allowance
    ]


def _terms(text: Column) -> Column:
    return split(lower(text), r"\P{L}+")
