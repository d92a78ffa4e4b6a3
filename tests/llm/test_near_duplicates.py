import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from playtrail.llm.components import find_connected_components
from playtrail.llm.hamming import HammingIndex, SignatureLayout
from playtrail.llm.minhash import Similarity
from playtrail.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from playtrail.llm.queries import near_duplicate_components
from playtrail.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    write_corpus,
)

pytestmark = pytest.mark.slow


def brute_force(texts):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(set(zip(words, words[1:])) or {(word,) for word in words})
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (i, len(shingle_sets[i]), component, i == component)
        for i, component in enumerate(components)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_components_match_brute_force(shuffling_spark, samples, tmp_path):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Same", "sAME", "É", "é", "x x x", "x x", "x"],
        # One pair exactly at the Jaccard similarity threshold, and one just below it.
        *(
            " ".join(f"{prefix}{word}" for word in words[:size])
            for prefix, size in zip("aabb", (101, 81, 101, 80))
        ),
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        # Variants of a document that is not in the corpus, with many pairs on either side of the threshold.
        *(
            apply_random_edits(generate_text(2, 120), rng.randint(2, 6), rng)
            for _ in range(80)
        ),
        *[long_text, apply_random_edits(long_text, 100, rng), long_text[:150_000]],
        *(text for _, text in sample_rows(samples)),
    ]
    rng.shuffle(texts)
    result = near_duplicate_components(
        shuffling_spark, write_corpus(tmp_path, documents=numbered(texts))
    )
    assert collect_sorted_tuples(result) == brute_force(texts)


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (5, second),
        (6, second + " more"),
        (None, third),
        (7, None),
        (8, None),
    ]
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows)), "doc_id", "component_id", "kept"
    ) == [
        *[(5, 5, True)] * 3,
        *[
            (6, 5, False),
            (7, 7, True),
            (8, 8, True),
            (None, 5, False),
            (None, None, True),
        ],
    ]
    deduplicated = collect_sorted_tuples(drop_near_duplicates(documents(spark, rows)))
    assert deduplicated == [
        *sorted([(5, first), (5, second)]),
        (7, None),
        (8, None),
        (None, third),
    ]


@pytest.mark.parametrize("errors", [0, 2])
def test_index_finds_all_pairs_within_hamming_radius(shuffling_spark, errors):
    session = shuffling_spark.newSession()
    for setting, value in (
        shuffling_spark.conf.getAll | {"spark.sql.shuffle.partitions": "40"}
    ).items():
        if setting.endswith(("shuffle.partitions", "minRows")):
            session.conf.set(setting, value)
    rng = random.Random(errors)
    layout = SignatureLayout(chunks=2, symbols=4, bits=2, errors=errors)
    symbols = [rng.choices(range(4), (5, 1, 1, 1), k=8) for _ in range(120)]
    signatures = [
        [
            sum(symbol << 2 * i for i, symbol in enumerate(chunk))
            for chunk in (row[:4], row[4:])
        ]
        for row in symbols
    ]
    items = materialize(
        session.createDataFrame(pa.table({"node": range(120), "signature": signatures}))
    )
    index = HammingIndex(items, layout, lambda left, right: True)
    components = session.range(60).selectExpr(
        "id AS node", "id div 40 * 40 AS component"
    )

    def in_different_components(a, b):
        return not (a < 60 and b < 60 and a // 40 == b // 40)

    found_pairs = {
        tuple(sorted(pair))
        for pair in index.hub_pairs()
        .union(index.remaining_pairs(components, tile_side=8))
        .collect()
    }
    pairs_in_radius = {
        (a, b)
        for a, b in combinations(range(120), 2)
        if sum(map(int.__ne__, symbols[a], symbols[b])) <= layout.radius
    }
    assert (
        {pair for pair in pairs_in_radius if in_different_components(*pair)}
        <= found_pairs
        <= pairs_in_radius
    )


def test_pair_count_is_linear_in_number_of_variants(spark):
    # Each variant is a near-duplicate of the original, but not of any other variant.
    rng = random.Random(2)
    original = generate_text(4, 200)
    similarity = Similarity(shingle_words=2)
    docs = documents(
        spark,
        numbered(
            [*(apply_random_edits(original, 9, rng) for _ in range(400)), original]
        ),
    )
    items = docs.select(
        col("doc_id").alias("node"), similarity.profile(col("text")).alias("profile")
    )
    index = HammingIndex(
        materialize(items.select("node", "profile.*")),
        similarity.layout,
        similarity.is_possible,
    )
    pairs = collect_sorted_tuples(index.hub_pairs())
    assert {(variant_id, 400) for variant_id in range(400)} <= set(pairs) and len(
        pairs
    ) < 1200


def test_long_chains_resolve_to_minimum_node_in_any_order(spark):
    nodes = random.Random(3).sample(range(1_000), 1_000)
    chains = [nodes[:700], sorted(nodes[700:])]
    a, b = zip(*(edge for chain in chains for edge in pairwise(chain)), (5, 5))
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        collect_sorted_tuples(
            find_connected_components(spark.createDataFrame(pa.table({"a": a, "b": b})))
        )
        == expected
    )
