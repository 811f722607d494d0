"""PII detectors, each defined by a regex and a validator.

The patterns use possessive quantifiers and lookbehind. They find the same matches as the plain
forms, but run in linear time and without stack growth on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Detector(NamedTuple):
    """Detector for one entity type. A match that fails ``is_valid`` is dropped, and its span is not rescanned.

    ``cue`` is a cheap prefilter pattern found in every text that has a match. ``identity`` normalizes
    different spellings of an entity to the same value.
    """

    kind: str
    pattern: str
    cue: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


EMAIL = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP = Detector(
    "ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", "[0-9]", _is_ip_address
)
CARD = Detector("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card, _extract_digits)
PHONE = Detector(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", _is_phone, _extract_digits
)
IDENTIFIER_DETECTORS = (EMAIL, IP, CARD, PHONE)


def make_term_detector(kind: str, terms: Sequence[str]) -> Detector:
    """Build a case-insensitive detector for the given words or phrases, such as names or diagnoses."""
    if not terms or not all(terms):
        raise ValueError("terms must not be empty")
    alternation = (
        "(?iu:" + "|".join(map(re.escape, sorted(terms, key=len, reverse=True))) + ")"
    )
    return Detector(
        kind, rf"(?<![\p{{L}}\p{{N}}]){alternation}(?![\p{{L}}\p{{N}}])", alternation
    )
