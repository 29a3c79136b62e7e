"""Format-preserving pseudonymisation of personally identifiable information (PII).

Every value that passes validation is encrypted with a keyed permutation of its format's valid values: a card number
maps to another with a valid check digit, and a date to another calendar date. A pseudonym depends only on the key and
the value, so the mapping is one-to-one, is consistent across documents and runs, and needs neither a lookup table
nor a shuffle. Pseudonyms have the same length as the original values, so text offsets remain valid.

Anyone with the key can reverse the mapping. Separators, a card's first digit, the country code of a phone number or
an IBAN, and an email address's top-level domain are left unchanged.
"""

import re
import string
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import quoted
from shelfmark.llm.batches import map_slices
from shelfmark.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Patterns for each kind of PII, in priority order. A match must still pass validation.
_ALONE = r"(?<![A-Za-z0-9])(?<!\d[.-])"
_THEN_NO_DIGITS = r"(?![A-Za-z0-9]|[.-]\d)"
PII_PATTERNS = {
    "email": r"(?u:(?<![\w%+-])[\w%+-][\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
    "iban": _ALONE
    + r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
    "card": _ALONE
    + r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    + _THEN_NO_DIGITS,
    "ssn": _ALONE + r"\d{3}-\d\d-\d{4}" + _THEN_NO_DIGITS,
    "phone": _ALONE
    + r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}"
    + r"|\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14})"
    + _THEN_NO_DIGITS,
    "ipv4": _ALONE + r"\d{1,3}(?:\.\d{1,3}){3}" + _THEN_NO_DIGITS,
    "date": _ALONE
    + r"(?:\d{4}-\d\d-\d\d|(?:\d\d?/\d\d?/|\d\d?\.\d\d?\.|\d\d? [A-Z][a-z]{2,8} |[A-Z][a-z]{2,8} \d\d?, )\d{4})"
    + r"(?!\d|[.-]\d)",
}

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)

# Field orders to try when parsing a date, keyed by its first separator.
_MONTH_FIRST = ("month", "day", "year")
_DAY_FIRST = ("day", "month", "year")
_DATE_ORDERS = {"-": [("year", "month", "day")], ".": [_DAY_FIRST]} | dict.fromkeys(
    "/ ", [_MONTH_FIRST, _DAY_FIRST]
)
_MONTHS = "January February March April May June July August September October November December".split()

# Valid IPv4 octet values by digit count, and valid SSN area numbers.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_AREAS = (*range(1, 666), *range(667, 900))

# Country calling codes: the one-digit code 7, then the two-digit codes. All others have three digits.
_COUNTRY_CODE = r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_CACHE_SIZE = 50_000


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_PATTERNS),
    text: str = "text",
) -> DataFrame:
    """Pseudonymise PII throughout each text and add ``pii_spans``, an array of ``(kind, start, end)``.

    Offsets are in code points, end exclusive. Matches that fail validation are left unchanged. A null text stays
    null and has no spans. Each row is processed independently, regardless of its other columns.
    """
    return _rewrite_column(
        docs, Rewriter(FeistelCipher(key), tuple(kinds), step=1), text
    )


def reidentify(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_PATTERNS),
    text: str = "text",
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same ``key`` and ``kinds``."""
    return _rewrite_column(
        docs, Rewriter(FeistelCipher(key), tuple(kinds), step=-1), text
    )


def _rewrite_column(docs: DataFrame, rewriter: "Rewriter", text: str) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        candidate_results = map(
            rewriter.rewrite, texts.filter(candidate_mask).to_pylist()
        )
        row_results = [
            next(candidate_results) if is_candidate else (None, [])
            for is_candidate in candidate_mask.to_pylist()
        ]
        # Send only the modified texts back to the JVM.
        new_texts = pa.array(
            [new_text if spans else None for new_text, spans in row_results], texts.type
        )
        spans = pa.array([spans for _, spans in row_results], pa.list_(_SPAN_TYPE))
        return pa.StructArray.from_arrays([new_texts, spans], ["text", "spans"])

    original = F.make_valid_utf8(quoted(text))
    result = map_slices(original, lambda: rewrite_batch, _RESULT_SCHEMA)
    return docs.withColumns(
        {text: F.coalesce(result["text"], original), "pii_spans": result["spans"]}
    )


@dataclass(frozen=True)
class Rewriter:
    """Replaces PII in text. Each kind has a method that returns a value's pseudonym, or None if the value is invalid."""

    cipher: FeistelCipher
    kinds: tuple[str, ...] = tuple(PII_PATTERNS)
    step: int = 1
    _recent: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self):
        if (
            not self.cipher.key
            or not self.kinds
            or not set(self.kinds) <= set(PII_PATTERNS)
        ):
            raise ValueError(f"give a key, and kinds among {', '.join(PII_PATTERNS)}")

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        pattern = re.compile(
            "|".join(f"(?P<{kind}>{PII_PATTERNS[kind]})" for kind in self.kinds),
            re.ASCII,
        )
        segments, spans, last_end = [], [], 0
        for start, end in _find_candidate_spans(text):
            while match := pattern.search(text, max(start, last_end), end):
                # A rejected match may overlap a valid one, so resume the search just after its start.
                start = match.start() + 1
                if pseudonym := self._pseudonym(match.lastgroup, match[0]):
                    segments += [text[last_end : match.start()], pseudonym]
                    last_end = match.start() + len(pseudonym)
                    spans.append((match.lastgroup, match.start(), last_end))
        return "".join([*segments, text[last_end:]]), spans

    def _pseudonym(self, kind: str, value: str) -> str | None:
        """Return a value's pseudonym, caching recent results because encryption costs far more than matching."""
        if (kind, value) not in self._recent:
            if len(self._recent) >= _CACHE_SIZE:
                self._recent.clear()
            self._recent[kind, value] = getattr(self, kind)(value)
        return self._recent[kind, value]

    def card(self, value: str) -> str | None:
        digits = _extract_digits(value)
        if _luhn_digit(digits[:-1]) != digits[-1]:
            return None
        payload = digits[0] + self._characters(digits[1:-1], "card" + digits[0])
        return _apply_layout(value, payload + _luhn_digit(payload))

    def iban(self, value: str) -> str | None:
        """Pseudonymise an IBAN. A space-separated match may include the next word, so retry without trailing groups."""
        country = value[:2]
        check_digits = value[2:4]
        account = value[4:].replace(" ", "")
        if len(account) < 11:
            return None
        if _iban_check_digits(country, account) != check_digits:
            return self.iban(value.rpartition(" ")[0])
        account = self._characters(account, "iban" + country)
        return _apply_layout(
            value, country + _iban_check_digits(country, account) + account
        )

    def ssn(self, value: str) -> str | None:
        fields = [int(field) for field in value.split("-")]
        parts = self._choices(
            fields, [_SSN_AREAS, range(1, 100), range(1, 10_000)], "ssn"
        )
        return parts and "{:03}-{:02}-{:04}".format(*parts)

    def phone(self, value: str) -> str | None:
        digits = _extract_digits(value)
        if value.startswith("+") and digits[0] != "1":
            country = re.match(_COUNTRY_CODE, digits)[0]
            return _apply_layout(
                value,
                country
                + self._characters(digits.removeprefix(country), "phone" + country),
            )
        # North American area codes and exchanges start at 200, but lower values are accepted with a +1 prefix.
        fields = [int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])]
        code_ranges = [
            range(200) if code < 200 and value.startswith("+") else range(200, 1000)
            for code in fields[:2]
        ]
        parts = self._choices(fields, [*code_ranges, range(10_000)], "phone1")
        return parts and _apply_layout(
            value, digits[:-10] + "{:03}{:03}{:04}".format(*parts)
        )

    def ipv4(self, value: str) -> str | None:
        octets = value.split(".")
        tweak = f"ipv4{[len(octet) for octet in octets]}"
        parts = self._choices(
            [int(octet) for octet in octets],
            [_OCTETS[len(octet)] for octet in octets],
            tweak,
        )
        return parts and ".".join(map(str, parts))

    def date(self, value: str) -> str | None:
        """Pseudonymise a date, using cycle walking because a format such as ``3/4/1990`` cannot represent every date."""
        if not (parsed := _parse_date(value)):
            return None
        day, field_order, _ = parsed
        while True:
            day_offset = self.cipher.shift(
                (day - FIRST_DAY).days,
                (LAST_DAY - FIRST_DAY).days + 1,
                "date",
                self.step,
            )
            day = FIRST_DAY + timedelta(day_offset)
            if _parse_date(formatted := _format_date(day, field_order, value)) == (
                day,
                *parsed[1:],
            ):
                return formatted

    def email(self, value: str) -> str:
        """Pseudonymise an email address case-insensitively, preserving its casing and non-ASCII letters.

        Addresses that share a domain map to the same pseudonymous domain.
        """
        lowercased = value.encode().lower().decode()
        mailbox, _, domain = lowercased.partition("@")
        host, _, tld = domain.rpartition(".")
        new_host = self._characters(host, "host" + tld)
        plaintext_host = host if self.step > 0 else new_host
        new_address = f"{self._characters(mailbox, f'mailbox{plaintext_host}.{tld}')}@{new_host}.{tld}"
        return "".join(
            char.upper() if original_char.isupper() else char
            for char, original_char in zip(new_address, value)
        )

    def _characters(self, value: str, tweak: str) -> str:
        """Map each digit or ASCII letter to a character from the same alphabet."""
        domains = [
            next((alphabet for alphabet in _ALPHABETS if char in alphabet), char)
            for char in value
        ]
        return "".join(self._choices(value, domains, tweak))

    def _choices(
        self, parts: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list | None:
        """Apply the cipher over the Cartesian product of ``domains``, or return None if a part is outside its domain."""
        if not all(part in domain for part, domain in zip(parts, domains)):
            return None
        indices = [domain.index(part) for part, domain in zip(parts, domains)]
        new_indices = self.cipher.shift_digits(
            indices, [len(domain) for domain in domains], tweak, self.step
        )
        return [domain[index] for index, domain in zip(new_indices, domains)]


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the spans that may contain PII: regions around a digit or @, padded and extended to the end of a word."""
    matches = re.finditer(
        r"[0-9@](?:[^0-9@]{0,128}+[0-9@])*+(?=([^0-9@]{0,40}+[^\s0-9@]*+))", text
    )
    return [(max(match.start() - 64, 0), match.end(1)) for match in matches]


def _parse_date(value: str) -> tuple[date, tuple[str, ...], list[int]] | None:
    """Return the date, its field order and its field widths, or None if it is invalid or out of range."""
    month_numbers = {
        name: number
        for number, month in enumerate(_MONTHS, 1)
        for name in (month, month[:3])
    }
    fields = re.findall(r"\w+", value)
    for field_order in _DATE_ORDERS[re.search(r"\W", value)[0]]:
        parts = dict(zip(field_order, fields))
        with suppress(ValueError):
            day = date(
                int(parts["year"]),
                int(month_numbers.get(parts["month"], parts["month"])),
                int(parts["day"]),
            )
            return (
                (day, field_order, list(map(len, fields)))
                if FIRST_DAY <= day <= LAST_DAY
                else None
            )
    return None


def _format_date(day: date, field_order: Sequence[str], template: str) -> str:
    field_values = (getattr(day, name) for name in field_order)

    def format_field(match: re.Match) -> str:
        if match[0].isdigit():
            return str(next(field_values)).zfill(len(match[0]))
        return _MONTHS[next(field_values) - 1][: 3 if len(match[0]) == 3 else None]

    return re.sub(r"\w+", format_field, template)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_layout(template: str, characters: str) -> str:
    """Replace the letters and digits of ``template`` with ``characters``, preserving its separators."""
    replacements = iter(characters)
    return "".join(next(replacements) if char.isalnum() else char for char in template)


def _luhn_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"
