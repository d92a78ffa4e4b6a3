"""PII detection and masking tests. All addresses, numbers and credentials are synthetic or published test values."""

import hashlib
import random
import re

from playtrail.llm.personal_data import annotate_pii, mask_personal_data
from playtrail.llm.queries import personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    numbered,
    sample_rows,
    collect_sorted_tuples,
    write_corpus,
)


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(match)))
    )
    return 12 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def finds(spark, texts):
    rows = annotate_pii(documents(spark, numbered(texts))).sort("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_base_spans_match_brute_force(spark, samples, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"ab_.@-+ ()😀\n",
        "0",
        "1.",
        "25",
        "256",
        "0000 ",
        "4111 1111 ",
        "x@y.z",
        "1.2.",
        "+49 30",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f a@b.c@d.e a@b. 1.2.3.4.5.6.7.8 999.1.1.1.1 00000000000000000001.2.3.4 99999999999.1.1.1",
        "😀 +000000000000 000000000000@a.b 10.0.0.1@host.example version 1.2.3.4 order 4111-1111-1111-1111",
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
        *(text for _, text in sample_rows(samples, size="sf0.01")),
    ]
    rows = [*numbered(texts), (None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]
    result = collect_sorted_tuples(
        personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    )

    def hash_spans(spans):
        return hashlib.sha256(",".join(spans).encode()).hexdigest()

    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert [row[:-1] for row in result] == sort_nulls_last(
        (
            doc_id,
            *(
                sum(span.startswith(kind) for span in spans)
                for kind in REFERENCE_DETECTORS
            ),
            hash_spans(spans),
        )
        for doc_id, spans in expected
    )
    assert all(
        hash_spans(
            span
            for span in row[-1].split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        )
        == row[-2]
        for row in result
    )


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 30_000,
    ]
    assert [len(spans) for spans in finds(spark, texts)] == [0, 0, 0, 1, 30_000]


def test_pattern_matches_are_validated_by_checksum(spark):
    accounts = [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "NO93 8601 1117 947",
        "BE68 5390 0754 7034",
    ]
    texts = [
        *(f"pay {account} BY noon" for account in accounts),
        "GB82 WEST 1234 5698 7654 33",
        "4111 1111 1111 1112",
    ]
    ibans = [
        [text for kind, text, _ in spans if kind == "iban"]
        for spans in finds(spark, texts)
    ]
    assert ibans == [*([account] for account in accounts), [], []]


def test_context_words_adjust_confidence_score(spark):
    api_key = "k3y" * 10
    expected_by_text = {
        "server 10.1.2.3": [("ip", "10.1.2.3", 1.0)],
        "see 10.1.2.3": [("ip", "10.1.2.3", 0.8)],
        "Version 10.1.2.3": [("ip", "10.1.2.3", 0.5)],
        "123-45-6789 is my SSN": [("ssn", "123-45-6789", 0.7)],
        "123-45-6789": [],
        "ssn 000-45-6789": [],
        f"ssn {'.' * 40} 123-45-6789": [],
        "call (202) 555-0142": [("local_phone", "(202) 555-0142", 0.7)],
        "recall (202) 555-0142": [],
        "call +1 (202) 555-0142": [("phone", "+1 (202) 555-0142", 1.0)],
        f'api_token = "{api_key}"': [("credential", api_key, 0.6)],
        f"commit {api_key}": [],
        "at 2001:db8::8a2e:370:7334, 12:30:45 or a::b": [
            ("ipv6", "2001:db8::8a2e:370:7334", 0.6)
        ],
    }
    assert (
        dict(zip(expected_by_text, finds(spark, expected_by_text))) == expected_by_text
    )


def test_masking_replaces_spans_and_merges_overlaps(spark):
    texts = [
        "😀 a@b.c,\n10.0.0.1@host.example and +000000000000!",
        "a@b.c",
        "nothing",
        None,
    ]
    masked = collect_sorted_tuples(
        mask_personal_data(documents(spark, numbered(texts)))
    )
    assert masked == numbered(
        ["😀 <email>,\n<email> and <phone>!", "<email>", "nothing", None]
    )
