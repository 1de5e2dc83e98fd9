"""Detect and mask personally identifiable information (PII).

A regex matches candidate spans, a checksum or format rule validates them, and context words raise or lower their
score. Each PII type is searched independently for leftmost, non-overlapping matches. Emails, IP addresses, card
numbers and international phone numbers are always reported, and their patterns consume all trailing digits.
Other types are reported only if they reach the score threshold (ambiguous types need a context word to do so) and
are not contained in a span of an earlier type. These include card and phone numbers adjacent to another number,
as in a table row, where the combined match fails validation.

All patterns run in linear time. Spans depend only on the text, so ids may be null or duplicated. Null text is
treated as empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from milepost.llm.frames import with_text_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

SPANS_SCHEMA = "spans array<struct<kind:string,start:int,end:int,score:double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII type. `hint` is a cheap prefilter regex that must match every text with a valid span.

    Set `may_overrun` if the pattern can consume following words. Invalid candidates are then retried with
    trailing words removed.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    words_for: str
    words_against: str = ""
    always_reported: bool = False
    may_overrun: bool = False

    def find(self, text: str) -> Iterator[Span]:
        pattern, end = regex.compile(self.pattern), 0
        while end < len(text) and (match := pattern.search(text, end)):
            validated = self._confirmed(match[0])
            start = match.start()
            end = match.start() + max(len(validated or match[0]), 1)
            if validated:
                context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(re.findall(r"[^\W\d_]+", context.lower()))
                polarity = words.isdisjoint(
                    self.words_against.split()
                ) - words.isdisjoint(self.words_for.split())
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(max(self.score + CONTEXT_WEIGHT * polarity, 0), 1), 2),
                )

    def _confirmed(self, candidate: str) -> str:
        while candidate and not self.confirm(candidate):
            candidate = candidate.rpartition(" ")[0] if self.may_overrun else ""
        return candidate


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def is_iban(text: str) -> bool:
    """Validate an IBAN with ISO 7064 mod-97, moving the first four characters to the end and mapping A-Z to 10-35."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Validate the checksum of a nine-digit US bank routing number."""
    return (
        int(text) > 0
        and sum(
            digit * weight
            for digit, weight in zip(_extract_digits(text), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Validate a US social security number: no part may be zero, and areas 666 and 900+ are never issued."""
    area, group, serial = map(int, re.split("[ -]", text))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


CARD_WORDS = (
    "card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta"
)
PHONE_WORDS = "phone telephone tel call mobile cell fax whatsapp telefon handy téléphone portable teléfono móvil"
REFERENCE_WORDS = "order invoice tracking serial sku isbn imei ticket"

RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=bool,
        score=0.85,
        words_for="email mail contact write courriel correo",
        words_against="placeholder dummy",
        always_reported=True,
    ),
    Recognizer(
        kind="ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=is_ip_address,
        score=0.6,
        words_for="ip address host client login server adresse dirección",
        words_against="version release build section chapter",
        always_reported=True,
    ),
    Recognizer(
        kind="card",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirm=is_card_number,
        score=0.7,
        words_for=CARD_WORDS,
        words_against=REFERENCE_WORDS,
        always_reported=True,
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=is_phone_number,
        score=0.65,
        words_for=PHONE_WORDS,
        words_against=REFERENCE_WORDS,
        always_reported=True,
    ),
    Recognizer(
        kind="iban",
        hint=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirm=is_iban,
        score=0.85,
        words_for="iban account bank transfer konto compte cuenta",
        may_overrun=True,
    ),
    Recognizer(
        kind="adjoining_card",
        hint=r"[0-9](?:[ -]?[0-9]){14}",
        # Match 15 or 16 digits in known issuer ranges, either contiguous or grouped as printed on a card.
        pattern=(
            r"(?<![\w.-])(?:[2-6][0-9]{15}|3[47][0-9]{13}"
            r"|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5})(?![\w-])"
        ),
        confirm=is_card_number,
        score=0.55,
        words_for=CARD_WORDS,
        words_against=REFERENCE_WORDS,
    ),
    Recognizer(
        kind="adjoining_phone",
        hint=r"\+[0-9]",
        pattern=r"(?<!\w)\+[0-9]{1,15}+(?:[ ().-]{1,2}[0-9]{1,12}+){0,7}(?![0-9])",
        confirm=is_phone_number,
        score=0.5,
        words_for=PHONE_WORDS,
        words_against=REFERENCE_WORDS,
        may_overrun=True,
    ),
    Recognizer(
        kind="ssn",
        hint=r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        confirm=is_social_security_number,
        score=0.4,
        words_for="ssn social security taxpayer",
        words_against=REFERENCE_WORDS,
    ),
    Recognizer(
        kind="routing",
        hint=r"[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        confirm=is_routing_number,
        score=0.25,
        words_for="routing aba bank wire",
        words_against=REFERENCE_WORDS,
    ),
    Recognizer(
        kind="telephone",
        hint=r"[0-9](?:[ ()./-]{0,2}[0-9]){8}",
        pattern=r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9])(?:[ ./-]?[0-9]){5,14}+(?!\w)",
        confirm=is_phone_number,
        score=0.25,
        words_for=PHONE_WORDS,
        words_against=REFERENCE_WORDS,
    ),
)


def find_personal_data(
    documents: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace the `spans` column with detected PII, ordered by recognizer and then by position.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `score` from 0 to 1.
    """
    return with_text_columns(
        documents,
        lambda texts: {"spans": _find_spans(texts, recognizers, min_score)},
        SPANS_SCHEMA,
    )


def mask_personal_data(
    documents: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span scoring at least `min_score` with a tag like [EMAIL]. Overlapping spans share one tag."""

    def mask_texts(texts: pa.Array) -> dict:
        spans_by_row = _find_spans(texts, recognizers, min_score)
        spans_to_mask = (
            [span for span in spans if span.score >= min_score]
            for spans in spans_by_row
        )
        return {"text": list(map(_mask_spans, texts.to_pylist(), spans_to_mask))}

    return with_text_columns(documents, mask_texts, "text string")


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            spans = recognizer.find(texts[row].as_py())
            if not recognizer.always_reported:
                spans = _drop_contained_spans(
                    spans_by_row[row],
                    [span for span in spans if span.score >= min_score],
                )
            spans_by_row[row] += spans
    return spans_by_row


def _drop_contained_spans(existing: list[Span], candidates: list[Span]) -> list[Span]:
    """Return the candidates not contained in any existing span. `candidates` must be sorted by start offset."""
    pending = sorted(existing, key=lambda span: -span.start)
    max_end = 0
    uncontained = []
    for span in candidates:
        while pending and pending[-1].start <= span.start:
            max_end = max(max_end, pending.pop().end)
        if span.end > max_end:
            uncontained.append(span)
    return uncontained


def _mask_spans(text: str, spans: list[Span]) -> str:
    pieces, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            pieces += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(pieces) + text[position:]
