import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm import suffix_runs
from playtrail.llm.anchors import find_anchors
from playtrail.llm.queries import deduplicated_strings
from playtrail.llm.suffix_dedup import remove_repeated_strings
from playtrail.llm.suffix_runs import Suffix, encode_run, merge_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    numbered,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    write_corpus,
)


def brute_force(rows, window):
    """Yield (doc_id, original bytes, deduplicated bytes, number of removed spans) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), np.int8)
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                duplicate_mask[i : i + window] = 1
        yield doc_id, text, np.frombuffer(text, np.uint8)[
            duplicate_mask == 0
        ].tobytes(), int(sum(np.diff(duplicate_mask, prepend=0) == 1))


@pytest.mark.slow
def test_deduplicated_digests_match_brute_force(spark, samples, tmp_path):
    at_threshold = "0123" + "é" * 190 + "x" * 16
    below_threshold = generate_text(1, 99)[:300].ljust(399, "y")
    passage = generate_text(2, 70)
    long_text = generate_text(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{affix}{body}{affix}"
            for body in (at_threshold, below_threshold.replace("ó", "o"))
            for affix in "AB"
        ),
        *[
            "q" * 400,
            "r" * 401,
            "ab" * 1_000,
            f"{passage} and {passage}",
            passage[:300],
            passage[300:],
        ],
        *[long_text, long_text.encode()[130_800:131_500].decode(errors="ignore")],
        *(text for _, text in sample_rows(samples)),
    ]
    rows = [
        *numbered(texts),
        *[(3, generate_text(4, 90))] * 2,
        (None, generate_text(5, 90)),
        (None, generate_text(6, 90) + at_threshold),
    ]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, kept_bytes, n_spans in brute_force(rows, 400)
    ]
    assert collect_sorted_tuples(
        deduplicated_strings(spark, write_corpus(tmp_path, documents=rows))
    ) == sort_nulls_last(expected)


@pytest.mark.slow
@pytest.mark.parametrize(
    ("window", "shard_suffixes"), [(60, 10_000), (60, 12), (14, 40)]
)
def test_skewed_anchors_and_near_duplicates_match_brute_force(
    shuffling_spark, window, shard_suffixes
):
    rng = random.Random(window)

    def make_noise(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    passages = [
        "".join(rng.choices("cdef", k=window + delta)) for delta in (-12, -8, -1, 5)
    ]
    rows = numbered(
        make_noise(20) + rng.choice(passages) + make_noise(20) for _ in range(200)
    )
    result_df = remove_repeated_strings(
        documents(shuffling_spark, rows), window, shard_suffixes
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept_bytes") == [
        (doc_id, kept_bytes) for doc_id, _, kept_bytes, _ in brute_force(rows, window)
    ]


@pytest.mark.slow
def test_kept_text_drops_partial_utf8_characters(spark):
    result_df = remove_repeated_strings(
        documents(spark, numbered(["1 shared é2", "3 shared è4", None])), window=6
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept_bytes", "kept_text") == [
        (0, b"1\xa92", "12"),
        (1, b"3\xa84", "34"),
        (2, b"", ""),
    ]


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)), min_size=1, max_size=9
    )
)
def test_merge_runs_yields_sorted_suffixes_with_common_prefix_lengths(runs):
    encoded_runs = [
        encode_run(Suffix(text, b"before", 1, -2, 3) for text in sorted(run))
        for run in runs
    ]
    texts = sorted(text for run in runs for text in run)
    assert list(merge_runs(encoded_runs)) == [
        (len(os.path.commonprefix(pair)), Suffix(pair[1], b"before", 1, -2, 3))
        for pair in pairwise([b"", *texts])
    ]


def test_common_prefix_is_compressed_and_not_compared_again(monkeypatch):
    runs = [
        encode_run(
            Suffix(b"p" * 300 + bytes([i, run]), b"", 0, 0, 0) for i in range(50)
        )
        for run in range(8)
    ]
    assert len(runs[0]) < 302 + 50 * 30
    offsets, compare = [], suffix_runs.common_prefix
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda a, b, offset: offsets.append(offset) or compare(a, b, offset),
    )
    assert len(list(merge_runs(runs))) == 400
    assert sum(offset < 300 for offset in offsets) == len(runs) - 1


def test_anchors_are_sparse_and_cover_each_window_once():
    data = np.frombuffer(generate_text(1, 5_000).encode(), np.uint8)
    anchors, starts, ends = find_anchors(
        data, np.array([0, 1_000, len(data)]), window=400, length=161
    )
    covered_offsets = [
        offset for start, end in zip(starts, ends) for offset in range(start, end - 399)
    ]
    assert covered_offsets == [*range(601), *range(1_000, len(data) - 399)]
    assert (
        all((ends - 400 <= anchors) & (anchors + 161 <= starts + 400))
        and len(anchors) < len(data) / 100
    )
