"""Tests for detecting and sanitising PII and the terms that disclose it. All addresses, numbers and names are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakelens.llm.jobs import locate_personal_data
from stakelens.llm.personal_data import PREFILTER_PATTERN, PII_TYPES, find_personal_data
from stakelens.llm.sanitisation import DisclosureConfig, with_sanitised
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows, get_sample_dir

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_checksum = sum(
        sum(map(int, str(digit * (1 + i % 2))))
        for i, digit in enumerate(reversed(digits))
    )
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    matches = [
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


FRAGMENTS = [
    *"aé@. -+()0",
    "x.y",
    "@b.c",
    "1.",
    "255",
    "256",
    "4111 1111 ",
    "+1 555 0100",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pii_detection_matches_reference_patterns(text):
    assert find_personal_data(text) == reference_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "a@", "7", "7 ", "+7", "7.7 "])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert [
        span.kind for span in find_personal_data(unit * 300_000 + ", 0010.0.0.1")
    ] == ["ip"]


def test_sample_spans_match_reference_and_clean_documents_have_none(spark):
    texts_by_id = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    actual = collect_rows(locate_personal_data(spark, get_sample_dir("sf0.01")))
    assert len(actual) == len(texts_by_id)
    assert any("generalised" in spans for *_, spans in actual)
    for doc_id, *counts, digest, spans in actual:
        expected = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in reference_pii_spans(texts_by_id[doc_id])
        ]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in PII_TYPES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(PII_TYPES)
        ] == expected
        assert expected or not spans


def sanitise_texts(
    spark, texts: list, config: DisclosureConfig = DisclosureConfig()
) -> list:
    sanitised_df = with_sanitised(
        create_documents_df(spark, texts).repartition(3), config
    )
    return [
        text
        for _, text in sorted(collect_rows(sanitised_df["doc_id", "sanitised.text"]))
    ]


def test_disclosing_terms_are_generalised_or_removed(spark):
    pii_texts = [
        f"Écrire {i}: the Kaloström Zyxwell Qq ann@mail.example today" for i in range(3)
    ]
    background_texts = [
        f"écrire 0 1 2 the kalo today {generate_text(i, 20)}" for i in range(60)
    ]
    expected = [
        f"Écrire {i}: the Kal* [REMOVED] [REMOVED] [EMAIL] today" for i in range(3)
    ]
    assert (
        sanitise_texts(spark, pii_texts + background_texts)
        == expected + background_texts
    )


@pytest.mark.parametrize("threshold, shown", [(0.74, "[REMOVED]"), (0.76, "Zyx")])
def test_threshold_applies_to_fraction_of_information_disclosed(
    spark, threshold, shown
):
    """The entity occurs in 4 of 64 texts (4 bits). The term narrows the 64 down to 8, disclosing 3 of those bits (0.75)."""
    phone_numbers = [
        "+1 555 010 0199",
        "+1 (555) 010-0199",
        "+15550100199",
        "+1.555.010-0199",
    ]
    texts = (
        [f"Zyx {number}" for number in phone_numbers]
        + ["zyx alone"] * 4
        + ["other"] * 56
    )
    assert (
        sanitise_texts(spark, texts, DisclosureConfig(threshold))
        == [f"{shown} [PHONE]"] * 4 + texts[4:]
    )


@pytest.mark.parametrize("min_texts, shown", [(1, "[REMOVED]"), (2, "Quibb")])
def test_duplicate_texts_count_once_and_distant_terms_are_ignored(
    spark, min_texts, shown
):
    distant_term_texts = [f"Zyxwell {'and ' * (10 + i)}10.0.0.1" for i in range(3)]
    texts = ["Quibb bo@mail.example"] * 9 + distant_term_texts + ["and"] * 50
    actual = sanitise_texts(spark, texts, DisclosureConfig(min_texts=min_texts))
    assert actual[:12] == [f"{shown} [EMAIL]"] * 9 + [
        text.replace("10.0.0.1", "[IP]") for text in distant_term_texts
    ]


def test_handles_edge_case_texts_and_overlapping_spans(spark):
    long_text = "one " * 200_000
    texts = [
        *EDGE_CASE_TEXTS,
        "+4111 1111 1111 114 one 1.2.3.4@a.b.",
        f"{long_text}a@b.c",
    ]
    assert sanitise_texts(spark, texts) == [
        *EDGE_CASE_TEXTS,
        "[PHONE] one [EMAIL].",
        f"{long_text}[EMAIL]",
    ]
    assert sanitise_texts(spark, [f"to {i} a@b.c" for i in range(3)]) == [
        f"to {i} [EMAIL]" for i in range(3)
    ]
    assert sanitise_texts(spark, []) == []


def test_handles_duplicate_rows_and_column_collisions(spark):
    docs_df = create_documents_df(spark, [(None, "a@b.c")] * 2).withColumns(
        {"sanitised": F.lit(1), "sanitised_key": F.lit(2)}
    )
    sanitised_df = with_sanitised(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert_rows_equal(
        sanitised_df["sanitised.text", "sanitised_key"], [("[EMAIL]", 2)] * 2
    )
