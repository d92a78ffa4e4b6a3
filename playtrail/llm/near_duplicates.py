"""Near-duplicate detection with b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are first grouped into an equivalence class, so duplicates share one index
entry. Candidate pairs of classes are verified on their full shingle sets, then merged into connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    struct,
)

from playtrail.llm.components import find_connected_components
from playtrail.llm.documents import DOCUMENT_KEY, document_key, sanitized_text
from playtrail.llm.hamming import HammingIndex
from playtrail.llm.minhash import Similarity
from playtrail.operators.bloom import bloom_prefilter
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize, materialize_result


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the ``doc_id``, document key, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Near-duplicate pairs form connected components. The first document in each is kept and supplies the component id.
    Null texts and texts with no words never match. Duplicate rows count as one document, but each is returned.
    """

    def assign_components() -> DataFrame:
        profiles = docs.select(
            "doc_id",
            *document_key(),
            similarity.profile(sanitized_text()).alias("profile"),
        )
        profiles = materialize(profiles.select("doc_id", *DOCUMENT_KEY, "profile.*"))
        classes = materialize(
            profiles.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                F.min(
                    struct(*DOCUMENT_KEY, "n_shingles", "signature", "parities")
                ).alias("first")
            )
            .select(
                "set_digest", "first.*", monotonically_increasing_id().alias("node")
            )
        )
        canonical_docs = classes.join(
            _find_duplicate_classes(docs, classes, similarity), "node", "left"
        ).select(
            "set_digest",
            coalesce("keeper", struct(*DOCUMENT_KEY, "node")).alias("keeper"),
        )
        return skew_join(
            profiles.drop("signature", "parities"),
            canonical_docs,
            ["set_digest"],
            "left",
        ).selectExpr(
            "doc_id",
            *DOCUMENT_KEY,
            "n_shingles",
            "if(keeper.id < id, keeper.id, doc_id) AS component_id",
            "keeper IS NULL OR (keeper.id = id AND keeper.digest = digest) AS kept",
        )

    return materialize_result(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unmodified row for the first document in each component."""
    duplicate_keys = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select(*DOCUMENT_KEY)
    )
    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    return (
        keyed_docs.join(duplicate_keys, DOCUMENT_KEY, "left_anti")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _find_duplicate_classes(
    docs: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each duplicate class (``node``) to the first class in its component (``keeper``), omitting the roots."""
    index = HammingIndex(
        classes.select("node", "n_shingles", "signature", "parities"),
        similarity.layout,
        similarity.is_possible,
    )
    components = find_connected_components(
        _verify_candidate_pairs(
            materialize(index.hub_pairs()), docs, classes, similarity
        )
    )
    remaining_pairs = materialize(
        index.remaining_pairs(
            components.selectExpr("node.node", "root.node AS component")
        )
    )
    if not remaining_pairs.isEmpty():
        new_edges = _verify_candidate_pairs(remaining_pairs, docs, classes, similarity)
        components = (
            components
            if new_edges.isEmpty()
            else find_connected_components(new_edges.union(components))
        )
    return components.selectExpr("node.node", "root AS keeper")


def _verify_candidate_pairs(
    pairs: DataFrame, docs: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose texts are near duplicates, with each endpoint as a struct that sorts by document key."""
    endpoints = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    candidate_keys = materialize(
        classes.join(endpoints, "node").select(*DOCUMENT_KEY, "node")
    )
    texts = bloom_prefilter(
        docs.select(*document_key(), sanitized_text().alias("text")),
        candidate_keys,
        DOCUMENT_KEY,
    ).join(candidate_keys, DOCUMENT_KEY)
    texts = materialize(
        texts.dropDuplicates(DOCUMENT_KEY).select(
            "node", struct(*DOCUMENT_KEY, "node").alias("end"), "text"
        )
    )
    with_text_a = skew_join(pairs, texts.toDF("a", "end_a", "text_a"), ["a"])
    with_both_texts = skew_join(
        with_text_a, texts.toDF("b", "end_b", "text_b"), ["b"], measured_on=pairs
    )
    return materialize(
        with_both_texts.filter(
            similarity.holds(col("text_a"), col("text_b"))
        ).selectExpr("end_a AS a", "end_b AS b")
    )
