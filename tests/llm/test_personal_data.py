"""Test PII detection against a Python regex reference. All addresses and numbers are synthetic."""

import hashlib
import re

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents,
    random_text,
    with_extra_columns,
)
from wardhouse.llm import queries
from wardhouse.llm.personal_data import BASE_RECOGNISERS, find_personal_data

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_spans(spark, texts, *args):
    return [
        row.personal_spans
        for row in collect_sorted(
            find_personal_data(create_documents(spark, texts), *args)
        )
    ]


def test_base_recognisers_match_reference_regexes(spark):
    fragments = [
        *"..@@ -+()_😀\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "00",
        "25",
        "256",
        "1.2",
        "+1 555",
        "0100123",
        CARD_NUMBER,
    ]
    fragments += ["order"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "+378282246310005",
        "1.2.3.4@5.6.7.8",
        "1.1.1." + "9" * 30,
        "1.1.1." + "0" * 30,
    ]
    texts += [random_text(seed, fragments, 60) for seed in range(500)]
    expected = list(map(brute_force, texts))
    assert {kind for spans in expected for *_, kind in spans} == set(REFERENCE_RULES)
    assert [
        [span[:3] for span in spans]
        for spans in collect_spans(spark, texts, BASE_RECOGNISERS)
    ] == expected


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "GB82WEST12345698765432": [("iban", 0.8)],
        "My bank: DE89 3704 0044 0532 0130 00.": [("iban", 1.0)],
        "IBAN GB82WEST12345698765433": [],
        CARD_NUMBER: [("card", 0.8)],
        f"{CARD_NUMBER} is my Visa": [("card", 1.0)],
        f"order {CARD_NUMBER}": [("card", 0.6)],
        f"card{' ' * 50}{CARD_NUMBER}": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        "Social Security no. 219-09-9999": [("ssn", 0.6)],
        "part 219-09-9999": [],
        "SSN 000-09-9999": [],
        "call (202) 555-0143": [("local_phone", 0.6)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, cases)
    ] == list(cases.values())


def test_handles_long_runs_and_many_matches(spark):
    *long_run_spans, email_spans = collect_spans(
        spark,
        ["a" * 500_000 + "@", "1" * 500_000, "1 " * 250_000, "é a@b.co " * 20_000],
    )
    assert long_run_spans == [[], [], []]
    assert [(span.start, span.end) for span in email_spans] == [
        (9 * n + 2, 9 * n + 8) for n in range(20_000)
    ]


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_extra_columns(
        spark.createDataFrame([(None, "a@b.co")] * 2, DOCUMENTS_SCHEMA),
        "personal_spans",
        "x",
        "span",
    )
    result_df = find_personal_data(docs).select("personal_spans.kind", "x", "span")
    assert result_df.collect() == [(["email"], "extra", "extra")] * 2
    assert collect_spans(spark, []) == []


def test_sample_corpus_findings_match_reference_without_python_udfs_or_shuffle(
    spark, small_lake, capsys
):
    findings = queries.personal_data_findings(spark, small_lake)
    findings.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    for row, doc in zip(
        collect_sorted(findings),
        collect_sorted(queries.read_table(spark, small_lake, "documents")),
        strict=True,
    ):
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in brute_force(doc.text)
        )
        counts = [formatted_spans.count(f"{kind}:") for kind in REFERENCE_RULES]
        assert row == (
            doc.doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
