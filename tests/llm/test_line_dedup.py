import random

import pytest
from pyspark.sql.functions import col

from playtrail.llm.line_dedup import remove_repeated_lines
from playtrail.llm.line_suffixes import LineSuffixArray
from playtrail.llm.queries import deduplicated_lines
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

NOTICE = "All rights reserved by nobody."


def brute_force(texts, min_chars, min_lines):
    """Deduplicate lines by finding each suffix's longest prefix match in a trie of all earlier suffixes."""
    trie, cleaned = {}, []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (index, stripped)
            for index, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        removed = set()
        for start in range(len(non_blank)):
            node, matched = trie, []
            for index, line in non_blank[start:]:
                matched += [(index, line)] if line in node else []
                node = node.setdefault(line, {})
            if (
                len(matched) >= min_lines
                or sum(len(line) for _, line in matched) >= min_chars
            ):
                removed.update(range(matched[0][0], matched[-1][0] + 1))
        cleaned.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
            if removed
            else text
        )
    return numbered(cleaned)


def test_removes_later_duplicates_and_keeps_short_matches(spark, tmp_path):
    long_text = generate_text(1, 60_000, per_line=6)
    rows = [
        (1, f"Yes.\n{NOTICE}\nEnd"),
        (2, f"Own words\n  {NOTICE}\r\n\nEnd\n\nYes."),
        (3, "Yes."),
        *[(4, "A row that comes twice is one document.")] * 2,
        (None, f"{NOTICE}\nlast"),
        (5, None),
        (6, long_text),
        (7, f"{long_text}\ntail"),
        (8, "\n".join(["the same line over and over"] * 5_000)),
    ]
    result = deduplicated_lines(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_tuples(result) == [
        (1, 0, 0, 0, rows[0][1]),
        (2, 1, 3, len(NOTICE) + 9, "Own words\n\nYes."),
        (3, 0, 0, 0, "Yes."),
        *[(4, 0, 0, 0, rows[3][1])] * 2,
        (5, 0, 0, 0, None),
        (6, 0, 0, 0, long_text),
        (7, 1, 10_000, len(long_text) + 1, "tail"),
        (8, 1, 4_999, 28 * 4_999, "the same line over and over"),
        (None, 1, 1, len(NOTICE) + 1, "last"),
    ]


@pytest.mark.parametrize(("min_chars", "min_lines"), [(20, 4), (9, 7)])
def test_duplicate_spans_of_any_length_match_brute_force(
    shuffling_spark, samples, min_chars, min_lines
):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b", "cc", "dé", "", "seven77", NOTICE]
    generated_docs = [
        rng.choices(lines, (6, 4, 1, 3, 2, 2, 1, 1), k=rng.randint(1, 40))
        for _ in range(60)
    ]
    generated_docs += [
        rng.choice(generated_docs)[rng.randrange(5) :] + rng.choice(generated_docs)[:25]
        for _ in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map("\n".join, generated_docs),
        *(text for _, text in sample_rows(samples)),
    ]
    rng.shuffle(texts)
    result = remove_repeated_lines(
        documents(shuffling_spark, numbered(texts)), min_chars, min_lines
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == brute_force(
        texts, min_chars, min_lines
    )


def test_ranks_match_suffix_array_positions(spark):
    word = "mississippimiss"
    lines = spark.range(len(word)).selectExpr(
        "0L AS id",
        "0L AS digest",
        "int(id) AS place",
        f"struct(bigint(ascii(substr('{word}', int(id) + 1))) AS high) AS line_id",
    )
    suffixes = LineSuffixArray(materialize(lines), depth=8).suffixes
    assert collect_sorted_tuples(suffixes.select("rank", col("place"))) == numbered(
        sorted(range(len(word)), key=lambda start: word[start:])
    )
