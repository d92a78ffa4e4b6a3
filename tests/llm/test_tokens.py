"""Tests that token counting and sequence packing exactly match the ``tokenizers`` library."""

import json
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtrail.llm.packing import assemble_sequences, pack_documents
from playtrail.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packed_pieces,
    token_counts,
)
from playtrail.llm.token_counts import count_tokens, build_pre_token_vocabulary
from playtrail.llm.tokenization import load_tokenizer, tokenizer_path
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

FRAGMENTS = [
    *" \n\t\r'.,!<|>aZsé9İΣ\u0301\u0338\u00a0\u0085\x1c",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.one_of(
        st.sampled_from(FRAGMENTS), st.sampled_from(FRAGMENTS), st.text(max_size=2)
    )
).map("".join)


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def texts(samples):
    return [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        "x" * 20_000,
        *(text for _, text in sample_rows(samples)),
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_pre_tokenization_preserves_token_ids(spark, name):
    tokenizer = load_tokenizer(spark, tokenizer_path(name))
    reference_encode = make_reference_encoder(name)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_matches_reference(batch):
        pre_tokens, offsets = tokenizer.pre_tokens(pa.array(batch, pa.string()))
        ids = [tokenizer.encode(pre_token) for pre_token in pre_tokens.to_pylist()]
        assert [
            unpack_token_ids(b"".join(ids[start:end]))
            for start, end in pairwise(offsets)
        ] == list(map(reference_encode, batch))

    assert_matches_reference()


def test_unsupported_pre_tokenizer_is_rejected(spark, tmp_path):
    path = tmp_path / "other.json"
    path.write_text(
        json.dumps(
            {"normalizer": None, "pre_tokenizer": None, "added_tokens": [], "model": {}}
        )
    )
    with pytest.raises(ValueError, match="other.json"):
        load_tokenizer(spark, str(path))


def test_token_counts_match_reference_tokenizer(spark, tmp_path, texts):
    rows = [*numbered(texts), (None, "no id"), (4, "twice"), (4, "twice")]
    reference_encode = make_reference_encoder(COUNTING_TOKENIZER)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n_tokens := len(reference_encode(text)),
            n_tokens > 1024,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        token_counts(spark, write_corpus(tmp_path, documents=rows))
    ) == sort_nulls_last(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 50_000])
def test_token_counts_are_independent_of_broadcast_size(
    shuffling_spark, texts, broadcast_bytes
):
    rows = numbered(texts[:40]) + numbered(texts[:11])
    reference_encode = make_reference_encoder(COUNTING_TOKENIZER)
    tokenizer = load_tokenizer(shuffling_spark, tokenizer_path(COUNTING_TOKENIZER))
    counts_df = count_tokens(
        documents(shuffling_spark, rows), tokenizer, broadcast_bytes
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == sort_nulls_last(
        (doc_id, len(reference_encode(text))) for doc_id, text in rows
    )


def test_vocabulary_has_one_row_per_pre_token(spark):
    tokenizer = load_tokenizer(spark, tokenizer_path(COUNTING_TOKENIZER))
    vocabulary_df = build_pre_token_vocabulary(
        documents(spark, numbered(["to be, to be", "to be"])), tokenizer
    )
    assert collect_sorted_tuples(vocabulary_df) == [
        (" be", 3, 1),
        (" to", 1, 1),
        (",", 1, 1),
        ("to", 2, 1),
    ]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tmp_path, texts
):
    ids_by_doc = [
        [*ids, 1] for ids in map(make_reference_encoder(PACKING_TOKENIZER), texts)
    ]
    pieces = packed_pieces(
        spark, write_corpus(tmp_path, documents=numbered(texts))
    ).collect()
    sequence_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.offset, piece.start, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == dict(enumerate(map(len, ids_by_doc)))
    assert list(sequence_lengths) == list(range(len(sequence_lengths))) and set(
        list(sequence_lengths.values())[:-1]
    ) == {2048}


def test_packing_round_trips_all_rows_and_pads_only_last_sequence(spark):
    rows = [
        (1, "one two three"),
        (2, "one two three four five six seven"),
        (None, "hello"),
        (2, None),
        (3, "a"),
        (3, "a"),
    ]
    tokenizer = load_tokenizer(spark, tokenizer_path(PACKING_TOKENIZER))
    reference_encode = make_reference_encoder(PACKING_TOKENIZER)
    pieces_df = pack_documents(documents(spark, rows), tokenizer, 4, end_id=1)
    sequences = assemble_sequences(pieces_df, 4, pad_id=7).sort("sequence_id").collect()
    restored_docs = []
    for sequence in sequences:
        for offset, length, doc_id, start in sequence.boundaries:
            restored_docs += [] if start else [(doc_id, [])]
            restored_docs[-1][1].extend(
                unpack_token_ids(sequence.ids)[offset : offset + length]
            )
    assert sort_nulls_last(restored_docs) == sort_nulls_last(
        (doc_id, [*reference_encode(text), 1]) for doc_id, text in rows
    )
    assert [sequence.n_tokens for sequence in sequences] == [4, 4, 4, 4, 3]
    assert unpack_token_ids(sequences[-1].ids)[2:] == [1, 7]
