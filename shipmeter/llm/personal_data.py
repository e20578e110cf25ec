"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, then deobfuscated by transducers and scanned again. Matches from the
second pass are mapped back through every rewrite to character offsets in the original text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shipmeter.llm.corpus import Columns, Corpus, as_bytes
from shipmeter.llm.spans import Span
from shipmeter.llm.transducers import DEOBFUSCATORS, Transducer

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

# These patterns avoid catastrophic backtracking: they backtrack at most once over any character.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class PiiMatch(NamedTuple):
    """A PII span in source code points. `disguised` means it was found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] = DEOBFUSCATORS
) -> DataFrame:
    """Add PII matches as `identifiers`, and a `masked_text` with placeholders such as `[EMAIL]`.

    Matches are sorted by kind, in `PII_KINDS` order, and then by position. Direct matches are
    always kept; an obfuscated match is added unless a direct match of the same kind covers it.
    Overlapping matches share one placeholder. A null or empty text has no matches and an empty
    `masked_text`. Rows are processed independently, without a shuffle, in time linear in their
    length.
    """
    schema = (
        "identifiers array<struct<kind:string,start:int,end:int,disguised:boolean>>,"
        "masked_text string"
    )
    return Corpus(documents).annotate(partial(_scan_block, transducers), schema)


def detect_pii(
    text: str, transducers: Sequence[Transducer] = DEOBFUSCATORS
) -> list[PiiMatch]:
    """Return the PII matches in a single text."""
    rewrites, deobfuscated = [], text
    for transducer in transducers:
        rewrite = transducer(deobfuscated)
        if rewrite.edits:
            rewrites.append(rewrite)
            deobfuscated = rewrite.text

    matches = []
    for kind, detect in _DETECTORS.items():
        spans = [(start, end, False) for start, end in detect(text)]
        for span in detect(deobfuscated) if rewrites else ():
            if kind != "email" or _has_named_domain(deobfuscated[slice(*span)]):
                for rewrite in reversed(rewrites):
                    span = rewrite.source_span(*span)
                spans.append((*span, True))
        matches += (
            PiiMatch(kind, *span) for span in sorted(_drop_covered_spans(spans))
        )
    return matches


def _scan_block(transducers: Sequence[Transducer], block: pa.RecordBatch) -> Columns:
    texts = [text.decode(errors="replace") for text in as_bytes(block["text"])]
    matches = [detect_pii(text, transducers) for text in texts]
    return {
        "identifiers": matches,
        "masked_text": list(map(_mask_text, texts, matches)),
    }


def _mask_text(text: str, identifiers: list[PiiMatch]) -> str:
    parts, cursor = [], 0
    for match in sorted(identifiers, key=lambda match: match.start):
        if match.start >= cursor:
            parts += text[cursor : match.start], f"[{match.kind.upper()}]"
        cursor = max(cursor, match.end)
    return "".join([*parts, text[cursor:]])


def _drop_covered_spans(
    spans: list[tuple[int, int, bool]],
) -> Iterator[tuple[int, int, bool]]:
    max_end = 0
    for start, end, is_obfuscated in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        if not is_obfuscated or end > max_end:
            yield start, end, is_obfuscated
        max_end = max(max_end, end)


def _has_named_domain(address: str) -> bool:
    """Check for an alphabetic top-level domain, to exclude prices such as "3 @ 4.50"."""
    tld = address.rpartition(".")[2]
    return len(tld) > 1 and tld.isalpha()


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = [
            int(character) for character in reversed(match[0]) if character.isdigit()
        ]
        if 13 <= len(digits) <= 19:
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if luhn_sum % 10 == 0:
                yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.span()


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_KINDS = tuple(_DETECTORS)
