"""All names, addresses, card numbers and phone numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import collect_dicts, final_plan, stored, tuples
from thermogate.llm import jobs, personal_data
from thermogate.llm.identifiers import IDENTIFIER_DETECTORS, make_term_detector
from thermogate.llm.personal_data import DisclosurePolicy, find_personal_data, sanitise


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def identifier_spans(row):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["kind"] != "term"
    ]


def test_identifier_spans_match_reference_patterns(spark):
    parts = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "4111-1111",
        "+1 (555) 010",
    ]
    parts += ["-", " ", " ", "\n", "+", "9", "é", "🙂", "x", "+49 30 1234567"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]
    actual = collect_by_id(find_personal_data(documents(spark, texts)))
    assert [identifier_spans(actual[doc_id]) for doc_id in range(len(texts))] == list(
        map(plain_spans, texts)
    )
    assert {span[0] for text in texts for span in plain_spans(text)} == set(
        REFERENCE_PATTERNS
    )
    for doc_id, text in enumerate(texts):
        redacted, offset = "", 0
        for span in actual[doc_id]["spans"]:
            if span["end"] > offset:
                redacted = redacted + text[offset : span["start"]] + span["replacement"]
                offset = span["end"]
        assert actual[doc_id]["sanitised"] == redacted + text[offset:]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_quasi_identifiers_are_generalised_or_removed(request, session):
    filler = "the office is open " * 4
    texts = [
        f"Write to Xaverina Marlowitz at the office: xm@example.org. {filler} Ask for xaverina.",
        "Marlowitz is at XM@example.org",
        "Write to the office at 10.0.0.1",
        *[
            f"Write to the market at {number}. Ask for it. {filler}"
            for number in range(40)
        ],
    ]
    docs_df = documents(request.getfixturevalue(session), texts)
    actual = {
        doc_id: row["text"] for doc_id, row in collect_by_id(sanitise(docs_df)).items()
    }
    assert actual == dict(enumerate(texts)) | {
        0: f"Write to [REMOVED] mar* at the office: [EMAIL]. {filler} Ask for [REMOVED].",
        1: "mar* is at [EMAIL]",
        2: "Write to the office at [IP]",
    }


def test_quasi_identifier_is_detected_at_any_distance_from_entity(spark):
    filler = "the office is open " * 10
    texts = [
        f"Xaverina {filler}xm@example.org",
        f"Xaverina is {filler}xm@example.org",
        f"Quirinus {filler}10.0.0.1",
    ]
    actual = collect_by_id(sanitise(documents(spark, texts + [filler] * 40)))
    expected = [
        f"[REMOVED] {filler}[EMAIL]",
        f"[REMOVED] is {filler}[EMAIL]",
        f"[REMOVED] {filler}[IP]",
        filler,
    ]
    assert [actual[doc_id]["text"] for doc_id in range(4)] == expected


def test_term_redaction_matches_brute_force_cooccurrence_counts(spark_at_scale):
    rng, threshold = random.Random(2), 0.7
    addresses = [f"10.0.0.{octet}" for octet in range(40)]
    terms = [
        f"{a}x{b}{c}" for a in "abcdefghijkl" for b in "abcdefghijkl" for c in "abc"
    ]

    def sample_zipf(choices, count):
        return rng.choices(
            choices, [1 / (rank + 1) for rank in range(len(choices))], k=count
        )

    texts = [
        sample_zipf(terms, 25) + sample_zipf(addresses, rng.choice((0, 0, 1, 3)))
        for _ in range(150)
    ]
    texts += texts[:20] + [
        [*sample_zipf(terms, 20), "shared", "10.0.1.1", "10.0.1.2"] for _ in range(3)
    ]
    postings = {}
    for doc_id, text in enumerate(texts):
        for term in (*text, *(f"{word[:3]}*" for word in text)):
            postings.setdefault(term, set()).add(doc_id)

    def discloses(term, entity):
        info = -math.log(len(postings[entity]) / len(texts))
        return (
            math.log(len(postings[term] & postings[entity]) / len(postings[term]))
            + info
            >= threshold * info
        )

    def sanitise_word(word, text):
        disclosed = [token for token in text if "." in token and discloses(word, token)]
        if "." in word or not disclosed:
            return "[IP]" if "." in word else word
        return (
            "[REMOVED]"
            if any(discloses(f"{word[:3]}*", entity) for entity in disclosed)
            else f"{word[:3]}*"
        )

    docs_df = documents(spark_at_scale, list(map(" ".join, texts)))
    actual = collect_by_id(
        sanitise(docs_df, DisclosurePolicy(max_disclosure=threshold))
    )
    expected = [" ".join(sanitise_word(word, text) for word in text) for text in texts]
    mismatched_ids = [
        doc_id for doc_id, text in enumerate(expected) if actual[doc_id]["text"] != text
    ]
    assert not mismatched_ids, f"{len(mismatched_ids)} of {len(texts)} texts differ"
    assert all(
        any(marker in text for text in expected) for marker in ("*", "[REMOVED]")
    )


def test_threshold_is_a_fraction_of_entity_information_content(spark):
    # Of 32 texts, 2 contain the diagnosis (4 bits) and 4 contain the symptom, which discloses 3 of those bits.
    docs_df = documents(
        spark,
        ["Blue Fever cough", "cough, blue fever", "a cough", "a cough", *["a"] * 28],
    )
    detectors = [make_term_detector("diagnosis", ["blue fever"])]
    for threshold, expected in (
        (0.74, "[DIAGNOSIS] [REMOVED]"),
        (0.76, "[DIAGNOSIS] cough"),
    ):
        policy = DisclosurePolicy(detectors, min_texts=2, max_disclosure=threshold)
        assert collect_by_id(sanitise(docs_df, policy))[0]["text"] == expected


def test_sanitise_handles_edge_cases_and_long_inputs(spark):
    emails = " ".join(f"user{i}@example.org" for i in range(3000))
    texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "1.2.3.4",
        "1.2.3.4",
        emails,
        "b@" + "c." * 50_000 + "d",
    ]
    docs_df = documents(spark, texts, [*range(10), None, None, 12, 13], clashing=True)
    masked = {
        "1.2.3.4": "[IP]",
        emails: " ".join(["[EMAIL]"] * 3000),
        texts[-1]: "[EMAIL]",
    }
    updates = {
        text: {"text": masked_text, "n_chars": len(masked_text)}
        for text, masked_text in masked.items()
    }
    expected = [row | updates.get(row["text"], {}) for row in collect_dicts(docs_df)]
    assert sorted(map(repr, collect_dicts(sanitise(docs_df)))) == sorted(
        map(repr, expected)
    )
    assert tuples(sanitise(documents(spark, []))) == []


def test_report_uses_no_python_udfs_and_matches_reference_patterns(spark, data_dir):
    report_df = jobs.personal_data_spans(spark, data_dir)
    actual = collect_by_id(report_df)
    assert not re.search("Python|Arrow|Pandas", final_plan(report_df))
    assert any("term:" in row["spans"] for row in actual.values())
    for document in stored(data_dir, "documents"):
        spans, row = [
            ":".join(map(str, span)) for span in plain_spans(document["text"])
        ], actual[document["doc_id"]]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert sum(
            row[f"n_{detector.kind}"] for detector in IDENTIFIER_DETECTORS
        ) == len(spans)
        assert set(spans) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(spans)


def test_common_words_are_filtered_before_joins(spark_at_scale, monkeypatch):
    join_row_counts = []
    original_lookup = personal_data.lookup

    def spy_lookup(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(personal_data, "lookup", spy_lookup)
    common_text = " ".join(f"word{i}" for i in range(300))
    docs_df = documents(
        spark_at_scale, [f"{common_text} zebra nobody@example.org", *[common_text] * 50]
    )
    assert (
        collect_by_id(sanitise(docs_df))[0]["text"]
        == f"{common_text} [REMOVED] [EMAIL]"
    )
    assert max(join_row_counts) == 2
