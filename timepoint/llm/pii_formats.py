"""PII formats: detection patterns, validation, and conversion to and from mixed-radix numbers.

Each format's ``rewrite`` takes a match and a function that permutes values within given radices. It returns another
valid value in the same format, or null if the match is invalid.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.llm.expressions import let, extract_matches, replace_matches

Permute = Callable[[Column, Column], Column]

DIGIT = "[0-9]"

# Dates are permuted over the 73,049 days from 1900 to 2099, encoded as two mixed-radix digits (17 * 4297 = 73,049).
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)

MONTHS = "January February March April May June July August September October November December".split()


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def _extract_digits(text: Column) -> Column:
    return extract_matches(text, DIGIT).cast("array<bigint>")


def _permute_suffix(digits: Column, prefix_len: Column, permute: Permute) -> Column:
    """Keep the first ``prefix_len`` digits and permute the rest."""
    suffix_len = F.size(digits) - prefix_len
    return F.concat(
        F.slice(digits, 1, prefix_len),
        permute(
            F.slice(digits, prefix_len + 1, suffix_len),
            F.array_repeat(F.lit(10), suffix_len),
        ),
    )


def _append_luhn_digit(body: Column) -> Column:
    """Append the Luhn check digit to an array of digits."""
    terms = F.transform(F.reverse(body), lambda digit, i: digit * (2 - i % 2))
    total = F.aggregate(
        terms,
        F.lit(0).cast("bigint"),
        lambda acc, term: acc + term % 10 + F.floor(term / 10),
    )
    return F.array_append(body, F.pmod(-total, 10))


def _rewrite_card(text: Column, permute: Permute) -> Column:
    """Rewrite a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_digits(text)
    body = F.slice(digits, 1, F.size(digits) - 1)
    is_valid = (_append_luhn_digit(body) == digits) & (digits[0] > 0)
    return F.when(
        is_valid,
        replace_matches(
            text,
            DIGIT,
            let(_permute_suffix(body, F.lit(1), permute), _append_luhn_digit),
        ),
    )


def _iban_remainder(account: Column, country_and_check: Column) -> Column:
    values = F.transform(
        extract_matches(F.concat(account, country_and_check), r"\w"),
        lambda char: F.conv(char, 36, 10),
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: F.concat(acc.cast("string"), value).cast("int") % 97,
    )


def _rewrite_iban(text: Column, permute: Permute) -> Column:
    """Rewrite an IBAN, preserving the country code and any letters."""
    country = F.substring(text, 1, 2)
    account = F.substr(text, F.lit(5))

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - _iban_remainder(bban, F.concat(country, F.lit("00")))
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), bban)

    permuted_account = replace_matches(
        account,
        DIGIT,
        let(
            _extract_digits(account),
            lambda digits: _permute_suffix(digits, F.lit(0), permute),
        ),
    )
    return F.when(build_iban(account) == text, let(permuted_account, build_iban))


def _rewrite_phone(text: Column, permute: Permute) -> Column:
    """Rewrite a phone number, keeping its prefix: all but the last ten digits in North America, else the first three."""

    def replace_digits(digits: Column) -> Column:
        outside_north_america = text.rlike(r"^\+[2-9]")
        return replace_matches(
            text,
            DIGIT,
            _permute_suffix(
                digits,
                F.when(outside_north_america, 3).otherwise(F.size(digits) - 10),
                permute,
            ),
        )

    return let(_extract_digits(text), replace_digits)


def _rewrite_ssn(text: Column, permute: Permute) -> Column:
    """Rewrite an SSN. In a valid SSN, no part is zero, and the area number is below 900 and not 666."""
    area, group, serial = (F.split(text, "-")[i].cast("bigint") for i in range(3))

    def format_ssn(parts: Column) -> Column:
        area_offset = (parts[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", parts[0] + 1 + area_offset, parts[1] + 1, parts[2] + 1
        )

    encoded = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(permute(encoded, F.lit([898, 99, 9999])), format_ssn))


def _rewrite_ipv4(text: Column, permute: Permute) -> Column:
    """Rewrite an IPv4 address, keeping each octet within its range: 0-9, 10-99 or 100-255."""
    octets = F.split(text, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    permuted = permute(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
        radices,
    )
    return F.array_join(
        F.zip_with(
            permuted, lower_bounds, lambda offset, low: (offset + low).cast("string")
        ),
        ".",
    )


def _parse_date_parts(layout: str, text: Column) -> list[Column]:
    if "MMMM" not in layout:
        return [
            F.substring(text, layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        ]
    year, month, day = (
        F.regexp_extract(text, pattern, 0)
        for pattern in (r"\d{4}", "[A-Z][a-z]+", r"\d+")
    )
    return [year, F.array_position(F.lit(MONTHS), month).cast("string"), day]


def _rewrite_date(layout: str, text: Column, permute: Permute) -> Column:
    """Rewrite a date. The same date maps to the same pseudonym in every date format."""
    major_radix, minor_radix = DAY_RADICES
    day_offset = F.datediff(
        F.concat_ws("-", *_parse_date_parts(layout, text)).try_cast("date"),
        F.lit(FIRST_DAY),
    )

    def format_date(parts: Column) -> Column:
        return F.date_format(
            F.date_add(
                F.lit(FIRST_DAY), (parts[0] * minor_radix + parts[1]).cast("int")
            ),
            layout,
        )

    encoded = F.array(F.floor(day_offset / minor_radix), day_offset % minor_radix)
    return F.when(
        day_offset.between(0, major_radix * minor_radix - 1),
        let(permute(encoded, F.lit(list(DAY_RADICES))), format_date),
    )


def _rewrite_email(text: Column, permute: Permute) -> Column:
    """Rewrite an email address, preserving punctuation, case, the top-level domain and case-insensitive equality."""
    char_pattern = r"[A-Za-z0-9](?=.*\.)"

    def replace_chars(codes: Column) -> Column:
        lower_bounds = F.transform(
            codes,
            lambda code: F.when(code <= ord("9"), ord("0")).otherwise(
                code - code % 32 + 1
            ),
        )
        radices = F.transform(
            codes, lambda code: F.when(code <= ord("9"), 10).otherwise(26)
        )
        permuted = let(
            radices,
            partial(
                permute, F.zip_with(codes, lower_bounds, lambda code, low: code - low)
            ),
        )
        return replace_matches(
            text,
            char_pattern,
            F.zip_with(
                permuted, lower_bounds, lambda offset, low: F.char(offset + low)
            ),
        )

    return let(
        F.transform(extract_matches(text, char_pattern), lambda char: F.ascii(char)),
        replace_chars,
    )


def get_pii_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return all PII formats in order of precedence. ``day_first`` selects dd/MM/yyyy instead of MM/dd/yyyy."""
    octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    month = f"(?:{'|'.join(MONTHS)})"
    return [
        PiiFormat(
            "email",
            r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
            _rewrite_email,
        ),
        PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
            _rewrite_iban,
        ),
        PiiFormat(
            "card",
            r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
            _rewrite_card,
        ),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
        PiiFormat("ip", rf"{octet}(?:\.{octet}){{3}}", _rewrite_ipv4),
        PiiFormat(
            "phone",
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
            _rewrite_phone,
        ),
        PiiFormat("phone", r"\+[2-9](?:[ .-]?\(?\d\)?){7,14}(?<=\d)", _rewrite_phone),
        PiiFormat("date", r"\d{4}-\d\d-\d\d", partial(_rewrite_date, "yyyy-MM-dd")),
        PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_rewrite_date, "dd.MM.yyyy")),
        PiiFormat(
            "date",
            r"\d\d/\d\d/\d{4}",
            partial(_rewrite_date, "dd/MM/yyyy" if day_first else "MM/dd/yyyy"),
        ),
        PiiFormat("date", r"\d{4}/\d\d/\d\d", partial(_rewrite_date, "yyyy/MM/dd")),
        PiiFormat(
            "date", rf"[1-9]\d? {month} \d{{4}}", partial(_rewrite_date, "d MMMM yyyy")
        ),
        PiiFormat(
            "date",
            rf"{month} [1-9]\d?, \d{{4}}",
            partial(_rewrite_date, "MMMM d, yyyy"),
        ),
    ]
