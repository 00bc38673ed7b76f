"""Replace PII with format-preserving pseudonyms, using only built-in Spark functions.

A value that matches a known format and passes validation is parsed as a mixed-radix number, run
through a keyed Feistel permutation and rendered in its original layout. The pseudonym is therefore
also valid and has the same length. Equal values map to equal pseudonyms across documents, regardless
of spacing or punctuation, and distinct values never collide.

The rewrite is a single projection, with no lookup table and no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    format_string,
    lit,
    lpad,
    overlay,
    position,
    reverse,
    size,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from clicksieve.llm.expressions import (
    array_sum,
    bind,
    find_matches,
    record,
    replace_matches,
)
from clicksieve.llm.feistel import permute
from clicksieve.llm.frames import with_struct_fields


class PiiFormat:
    """Base class for a PII format and its conversion to and from digits.

    ``pattern`` must depend only on character classes, so that it matches a pseudonym exactly as it
    matched the original value.
    """

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Check whether a match is a valid value of this format."""
        return lit(True)

    def digits(self, value: Column) -> Column:
        """Extract the digits to permute."""
        raise NotImplementedError

    def radices(self, value: Column) -> Column:
        """Return the radix of each digit."""
        return transform(self.digits(value), lambda _: lit(10))

    def render(self, value: Column, digits: Column) -> Column:
        """Render ``digits`` in the layout of ``value``."""
        raise NotImplementedError


def _extract_numbers(value: Column, pattern: str) -> Column:
    return find_matches(value, pattern).cast("array<int>")


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds so that the pattern does not match inside a longer word or a dotted number."""
    return rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"


class Card(PiiFormat):
    """A payment card number with a valid Luhn check digit. The first digit, which identifies the network, is preserved.

    An unformatted number without the usual 16 digits must have a bank card prefix, to avoid matching timestamps.
    """

    kind = "card"
    pattern = _with_boundaries(
        r"\d{16}|[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    )

    @staticmethod
    def _luhn_remainder(digits: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(digits),
            lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
        )
        return array_sum(terms) % 10

    def is_valid(self, value: Column) -> Column:
        return self._luhn_remainder(_extract_numbers(value, r"\d")) == 0

    def digits(self, value: Column) -> Column:
        return _extract_numbers(value, r"(?<!^)\d(?!$)")

    def render(self, value: Column, digits: Column) -> Column:
        payload = concat(_extract_numbers(value, r"^\d"), digits)
        check_digit = (10 - self._luhn_remainder(array_append(payload, 0))) % 10
        return replace_matches(
            value, r"\d", array_append(payload, check_digit.cast("int"))
        )


class Phone(PiiFormat):
    """A North American phone number, or a plus sign followed by 8 to 15 digits. The world zone digit is preserved."""

    kind = "phone"
    pattern = _with_boundaries(
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"
    )
    _PERMUTED = r"(?<!\+)(?!^1-)\d"

    def digits(self, value: Column) -> Column:
        return _extract_numbers(value, self._PERMUTED)

    def render(self, value: Column, digits: Column) -> Column:
        return replace_matches(value, self._PERMUTED, digits)


class SocialSecurityNumber(PiiFormat):
    """A valid US Social Security number: no field is zero, and the area is below 900 and not 666."""

    kind = "ssn"
    pattern = _with_boundaries(r"\d{3}-\d\d-\d{4}")

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike(r"^(000|666|9)|-00-|-0000")

    def digits(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def render(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(PiiFormat):
    """An IPv4 address. The number of digits in each octet is preserved."""

    kind = "ip"
    pattern = _with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}")

    @staticmethod
    def _by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def is_valid(self, value: Column) -> Column:
        return array_max(_extract_numbers(value, r"\d+")) <= 255

    def digits(self, value: Column) -> Column:
        return transform(
            _extract_numbers(value, r"\d+"),
            lambda octet: octet - self._by_width(octet, 0, 10, 100),
        )

    def radices(self, value: Column) -> Column:
        return transform(
            _extract_numbers(value, r"\d+"),
            lambda octet: self._by_width(octet, 10, 90, 156),
        )

    def render(self, value: Column, digits: Column) -> Column:
        def render_octet(original: Column, digit: Column) -> Column:
            return lpad(
                (digit + self._by_width(original.cast("int"), 0, 10, 100)).cast(
                    "string"
                ),
                F.length(original),
                "0",
            )

        return array_join(
            zip_with(find_matches(value, r"\d+"), digits, render_octet), "."
        )


class Date(PiiFormat):
    """A date from 1900 to 2099, in a layout such as ``dd.MM.yyyy``. All layouts share one permutation."""

    kind = "date"
    _FIRST = date(1900, 1, 1)
    # The two centuries span 73,049 days. Using its two factors as radices keeps permuted dates in range.
    _HIGH, _LOW = 17, 4297

    def __init__(self, layout: str) -> None:
        self.layout = layout
        self.pattern = _with_boundaries(
            "".join(r"\d" if char.isalpha() else f"[{char}]" for char in layout)
        )

    def _day_number(self, value: Column) -> Column:
        fields = (
            substring(value, self.layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        return datediff(concat_ws("-", *fields).try_cast("date"), lit(self._FIRST))

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).between(0, self._HIGH * self._LOW - 1)

    def digits(self, value: Column) -> Column:
        return bind(
            self._day_number(value),
            lambda day: array((day / self._LOW).cast("int"), day % self._LOW),
        )

    def radices(self, value: Column) -> Column:
        return lit([self._HIGH, self._LOW])

    def render(self, value: Column, digits: Column) -> Column:
        return date_format(
            date_add(lit(self._FIRST), digits[0] * self._LOW + digits[1]), self.layout
        )


class _CharacterFormat(PiiFormat):
    """A format that replaces each character matched by ``permuted`` with one from the same alphabet."""

    permuted: str
    _ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
    ALPHABETS = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        _ACCENTED,
        _ACCENTED.upper(),
    )

    def _alphabet(self, char: Column) -> Column:
        return F.filter(
            lit(list(self.ALPHABETS)), lambda alphabet: alphabet.contains(char)
        )[0]

    def digits(self, value: Column) -> Column:
        return transform(
            find_matches(value, self.permuted),
            lambda char: position(char, self._alphabet(char)) - 1,
        )

    def radices(self, value: Column) -> Column:
        return transform(
            find_matches(value, self.permuted),
            lambda char: F.length(self._alphabet(char)),
        )

    def render(self, value: Column, digits: Column) -> Column:
        def render_char(original: Column, digit: Column) -> Column:
            return substring(self._alphabet(original), digit + 1, 1)

        return replace_matches(
            value,
            self.permuted,
            zip_with(find_matches(value, self.permuted), digits, render_char),
        )


class Email(_CharacterFormat):
    """An email address. Punctuation, the top-level domain and letters outside Latin-1 are preserved."""

    kind = "email"
    pattern = r"(?<![\p{L}\d])[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"
    permuted = rf"[{''.join(_CharacterFormat.ALPHABETS)}](?=.*\.)"


class Iban(_CharacterFormat):
    """An international bank account number with valid check digits. The country code is preserved."""

    # SEPA country codes, keyed by IBAN length.
    _COUNTRIES = {
        15: "NO",
        16: "BE",
        18: "DK|FI|NL",
        19: "SI",
        20: "AT|EE|LT|LU",
        21: "CH|HR|LI|LV",
        22: "BG|DE|GB|IE|VA",
        23: "GI",
        24: "AD|CZ|ES|RO|SE|SK",
        25: "PT",
        26: "IS",
        27: "FR|GR|IT|MC|SM",
        28: "CY|HU|PL",
        31: "MT",
    }
    kind = "iban"
    pattern = _with_boundaries(
        r"(?=[A-Z]{2}\d\d)(?:"
        + "|".join(
            rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
            for length, codes in _COUNTRIES.items()
        )
        + ")"
    )
    permuted = r"(?<=.{4})[A-Z\d]"

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rotated = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
        numbers = transform(
            find_matches(rotated, r"\S"), lambda char: conv(char, 36, 10).cast("int")
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, number: (acc * when(number < 10, 10).otherwise(100) + number)
            % 97,
        )
        return format_string("%02d", 98 - remainder)

    def is_valid(self, value: Column) -> Column:
        return substring(value, 3, 2) == self._check_digits(value)

    def render(self, value: Column, digits: Column) -> Column:
        return bind(
            super().render(value, digits),
            lambda iban: overlay(iban, self._check_digits(iban), 3),
        )


FORMATS = (
    Email(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    *map(Date, ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")),
    IpAddress(),
    Phone(),
)

# Every format contains one of these characters, so texts without any can skip the full scan.
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text_col: str = "text",
) -> DataFrame:
    """Replace the PII in each text and add a ``pii`` column listing each pseudonym's (kind, value) in order.

    Overlaps are resolved by leftmost match, then by format order. Matches that fail validation are left
    unchanged. Null and empty texts are returned unchanged with no pseudonyms, and long texts are processed
    in full. Rows are processed independently, so duplicate rows get identical results and empty input
    returns no rows. An existing ``pii`` column is overwritten.

    Anyone with the key can restore the original values. The query plan contains a digest of the key that
    allows the same, so treat the event logs as being as sensitive as the key.
    """
    return with_struct_fields(
        docs, _rewrite_text(col(text_col), text_col, key, formats, inverse=False)
    )


def pseudonymised_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Return only the rewritten text of :func:`pseudonymise`, as a column expression."""
    return _rewrite_text(text, "text", key, formats, inverse=False).text


def restore(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text_col: str = "text",
) -> DataFrame:
    """Reverse :func:`pseudonymise`. The ``pii`` column lists the original values."""
    return with_struct_fields(
        docs, _rewrite_text(col(text_col), text_col, key, formats, inverse=True)
    )


def _rewrite_text(
    text: Column, field_name: str, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    combined_pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def apply_replacements(replacements: Column) -> Column:
        rewritten = when(
            size(replacements) > 0,
            replace_matches(text, combined_pattern, replacements["value"]),
        ).otherwise(text)
        return record(
            **{field_name: rewritten},
            pii=F.filter(replacements, lambda match: match.kind.isNotNull()),
        )

    matches = when(
        text.rlike(_PREFILTER_PATTERN), find_matches(text, combined_pattern)
    ).otherwise(array())
    return bind(
        transform(matches, lambda value: _replace_match(value, key, formats, inverse)),
        apply_replacements,
    )


def _replace_match(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a match's kind and pseudonym, or a null kind and the unchanged match if no format accepts it."""

    def parse_as(i: int, fmt: PiiFormat) -> Column:
        fields = {
            "kind": lit(fmt.kind),
            "digits": fmt.digits(value),
            "radices": fmt.radices(value),
        }
        parsed = when(fmt.is_valid(value), record(format=lit(i), **fields))
        return when(value.rlike(rf"^(?:{fmt.pattern})\z"), parsed)

    def build_replacement(parsed: Column) -> Column:
        def render(digits: Column) -> Column:
            branches = (
                when(parsed.format == i, fmt.render(value, digits))
                for i, fmt in enumerate(formats)
            )
            return coalesce(*branches)

        pseudonym = bind(
            permute(parsed.digits, parsed.radices, key, parsed.kind, inverse), render
        )
        return record(
            kind=parsed.kind, value=when(parsed.isNotNull(), pseudonym).otherwise(value)
        )

    return bind(
        coalesce(*(parse_as(i, fmt) for i, fmt in enumerate(formats))),
        build_replacement,
    )
