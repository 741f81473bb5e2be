"""Tests for PII detection: parity with reference regexes, and learned patterns for PII they miss.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

from moodline.llm import jobs, pii
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def redact_texts(spark, texts, **options):
    rows = pii.redact(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [row.text for row in rows]


def test_detected_spans_match_reference_on_fuzzed_texts(spark):
    parts = [*"0129.. -+@_()\n😀é", "a", "a@b.c", "1.2.3", "0255", "256"]
    parts += ["4111111111111111", "+49 30 1234"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(800)]
    texts += ["a@b.c_d@e.f", "0" * 30 + ".1.1.1", "1 " * 50_000, "a@b" + ".c" * 50_000]
    result = pii.find_personal_data(
        documents(spark, texts), settings=pii.Bootstrap(iterations=1)
    )
    for row in result.collect():
        base_spans = [span[:3] for span in row.spans if not span.learned]
        assert base_spans == reference_spans(row.text), row.text[:200]
        for span in filter(lambda span: span.learned, row.spans):
            assert all(
                end <= span.start or span.end <= start for start, end, _ in base_spans
            )


def test_sample_report_span_counts_and_hashes_match_reference(
    spark, sample, sample_rows
):
    texts = {row.doc_id: row.text for row in sample_rows}
    report = jobs.find_pii_spans(spark, sample).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_spans(texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_confidence_propagates_from_seeds_through_contexts_to_shapes(spark):
    seeds = [f"Please call +1 555 010 {n:04} today" for n in range(60)]
    same_context = [f"Please call 555-01{n:02} today" for n in range(12)]
    others = [
        "Her desk has 555-0199.",
        *(f"Order 2024{n:02} has shipped" for n in range(20)),
    ]
    texts = seeds + same_context + others
    redacted = ["Please call [PHONE] today"] * 72
    assert (
        redact_texts(spark, texts, settings=pii.Bootstrap(iterations=1))
        == redacted + others
    )
    assert redact_texts(spark, texts) == redacted + [
        "Her desk has [PHONE].",
        *others[1:],
    ]


def test_context_shared_by_multiple_pii_kinds_detects_generic_identifiers(spark):
    seeds = [
        f"Contact: {value}"
        for n in range(4)
        for value in (f"u{n}@a.example", f"10.0.0.{n}")
    ]
    assert (
        redact_texts(spark, [*seeds, "Contact: ann_b1984"])[-1]
        == "Contact: [IDENTIFIER]"
    )


def test_context_words_below_min_lift_are_ignored(spark):
    seeds = [
        f"{word} 10.0.{len(word)}.{n}" for word in ("the", "host") for n in range(9)
    ]
    background = [
        generate_text(1, 2000).replace(" ", " the "),
        "a host of things " * 30,
    ]
    texts = [*seeds, *background, "the 20240101", "host db-0042"]
    assert redact_texts(spark, texts)[-2:] == ["the 20240101", "host [IP]"]
    no_min_lift = pii.Bootstrap(iterations=1, min_lift=0)
    assert redact_texts(spark, texts, settings=no_min_lift)[-2:] == [
        "the [IP]",
        "host [IP]",
    ]


def test_learns_new_kinds_from_seeds_and_cues_but_duplicates_add_no_support(
    spark, no_broadcasts
):
    patients = [(f"MR-100{n}", "patient") for n in range(6)]
    seeds = spark.createDataFrame(patients, "value string, kind string")
    texts = [f"chart MR-100{n}" for n in range(7)] + ["ping 10.0.0.1"] * 20
    texts += ["ping 20240101", 'password: "hunter2hunter2"']
    expected = ["chart [PATIENT]"] * 7 + ["ping [IP]"] * 20
    expected += ["ping 20240101", 'password: "[SECRET]"']
    assert redact_texts(spark, texts, seeds=seeds) == expected


def test_learned_shape_detects_phone_number_followed_by_other_digits(spark):
    seeds = [f"+1 (555) 010-000{n}" for n in range(9)]
    docs = documents(spark, [*seeds, "at +1 (555) 010-7672 192.0.2.218 today"])
    assert pii.redact(docs).filter("doc_id = 9").first().text == "at [PHONE] [IP] today"


def test_redacts_overlapping_spans_and_large_numbers_of_spans(spark):
    texts = [
        "😀 x@10.0.0.1.example é",
        "+378282246310005 end",
        "😀 a@b.example\n" * 20_000,
    ]
    assert redact_texts(spark, texts) == [
        "😀 [EMAIL] é",
        "[PHONE] end",
        "😀 [EMAIL]\n" * 20_000,
    ]


def test_redaction_changes_only_pii_in_edge_case_rows(odd):
    def redact_known_pii(text):
        pii_text = "ann@mail.example.org or +1 (555) 010-9999"
        return text and text.replace(pii_text, "[EMAIL] or [PHONE]")

    result = pii.redact(odd)
    assert result.dtypes == odd.dtypes
    expected = [
        (doc_id, redact_known_pii(text), "theirs")
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows_equal(result.select("doc_id", "text", "spans"), expected)


def test_empty_input_returns_no_rows(empty):
    assert pii.find_personal_data(empty).collect() == []
