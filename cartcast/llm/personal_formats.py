"""PII formats: how to detect and validate each type, and convert it to and from a mixed-radix number."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_repeat,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    element_at,
    floor,
    format_string,
    length,
    lit,
    lpad,
    month,
    overlay,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    year,
    zip_with,
)

from cartcast.llm.expressions import let, replace_matches

# Dates from 1900 to 2099. The day count equals the product of the two radices, so pseudonyms stay in range.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# English month names, keyed by date pattern field.
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NAMES = {"MMMM": _MONTHS, "MMM": [name[:3] for name in _MONTHS]}

_DATE_FIELD = re.compile("yyyy|M{1,4}|d{1,2}")

# Valid social security numbers: areas 1 to 899 except 666, groups 1 to 99, serials 1 to 9999.
_SSN_RADICES = (898, 99, 9999)
_UNUSED_SSN_AREA = 666

# Minimum value and number of values for one-, two- and three-digit octets.
_OCTET_FLOORS = (0, 10, 100)
_OCTET_RADICES = (10, 90, 156)

_DIGIT = "[0-9]"
_LETTER_OR_DIGIT = "[A-Za-z0-9]"


@dataclass(frozen=True)
class Format:
    """A PII format whose valid values map one-to-one to the mixed-radix numbers returned by ``read``.

    Attributes:
        pattern: Regex that matches a candidate value.
        read: Parses a value into its ``digits`` and ``radices``; returns null if the value is invalid.
        write: Formats new digits as a valid value, preserving the layout of the original value.
        before: Lookbehind assertion for the text preceding a value.
        after: Lookahead assertion for the text following a value.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    before: str = r"(?<![0-9][.-])"
    after: str = r"(?![A-Za-z0-9]|[.-][0-9])"


def _mixed_radix_number(digits: Column, radices: Column | tuple[int, ...]) -> Column:
    radices = lit(list(radices)) if isinstance(radices, tuple) else radices
    return struct(
        digits.cast("array<int>").alias("digits"),
        radices.cast("array<int>").alias("radices"),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(_DIGIT), 0).cast("array<int>")


def _fields(value: Column) -> Column:
    return regexp_extract_all(value, lit(_DIGIT + "+"), 0)


def _decimal_number(digits: Column) -> Column:
    return let(
        digits,
        lambda digits: _mixed_radix_number(digits, array_repeat(lit(10), size(digits))),
    )


def _luhn_sum(digits: Column) -> Column:
    terms = transform(
        reverse(digits),
        lambda digit, i: when((i % 2 == 0) | (digit == 9), digit).otherwise(
            digit * 2 % 9
        ),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _read_card(value: Column) -> Column:
    def parse_inner_digits(digits: Column) -> Column:
        is_valid = (digits[0] > 1) & (_luhn_sum(digits) % 10 == 0)
        return when(is_valid, _decimal_number(F.slice(digits, 2, size(digits) - 2)))

    return let(_extract_digits(value), parse_inner_digits)


def _write_card(value: Column, digits: Column) -> Column:
    """Format a card number, preserving the first digit (industry identifier) and recomputing the Luhn check digit."""
    body = concat(F.slice(_extract_digits(value), 1, 1), digits)
    return replace_matches(
        value,
        _DIGIT,
        array_append(body, pmod(-_luhn_sum(array_append(body, 0)), lit(10))),
    )


def _iban_remainder(value: Column) -> Column:
    chars = regexp_extract_all(
        concat(substr(value, lit(5)), value.substr(1, 4)), lit(_LETTER_OR_DIGIT), 0
    )
    char_values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        char_values,
        lit(0),
        lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _read_iban(value: Column) -> Column:
    is_valid = value.substr(3, 2).between("02", "98") & (_iban_remainder(value) == 1)
    return when(is_valid, _decimal_number(_extract_digits(substr(value, lit(5)))))


def _write_iban(value: Column, digits: Column) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return overlay(
            iban, lpad((98 - _iban_remainder(iban)).cast("string"), 2, "0"), 3
        )

    return let(
        replace_matches(value, _DIGIT, concat(lit([0, 0]), digits)), set_check_digits
    )


def _read_ssn(value: Column) -> Column:
    area, group, serial = (_fields(value)[i].cast("int") for i in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNUSED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    digits = array(
        area - 1 - (area > _UNUSED_SSN_AREA).cast("int"), group - 1, serial - 1
    )
    return when(is_valid, _mixed_radix_number(digits, _SSN_RADICES))


def _write_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] + 1 >= _UNUSED_SSN_AREA).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _phone_prefix_length(value: Column) -> Column:
    """Return the number of leading digits to preserve as the phone number's country or zone code."""
    national_prefix_len = size(_extract_digits(value)) - 10
    return (
        when(value.rlike(r"^\+[17]"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(national_prefix_len)
    )


def _read_phone(value: Column) -> Column:
    return _decimal_number(
        F.slice(_extract_digits(value), _phone_prefix_length(value) + 1, length(value))
    )


def _write_phone(value: Column, digits: Column) -> Column:
    return replace_matches(
        value,
        _DIGIT,
        concat(F.slice(_extract_digits(value), 1, _phone_prefix_length(value)), digits),
    )


def _lookup_by_octet_width(octet: Column, values: tuple[int, ...]) -> Column:
    return element_at(lit(list(values)), length(octet))


def _read_ip(value: Column) -> Column:
    digits = transform(
        _fields(value),
        lambda octet: octet.cast("int") - _lookup_by_octet_width(octet, _OCTET_FLOORS),
    )
    radices = transform(
        _fields(value), lambda octet: _lookup_by_octet_width(octet, _OCTET_RADICES)
    )
    is_valid = array_min(
        zip_with(digits, radices, lambda digit, radix: digit.between(0, radix - 1))
    )
    return when(is_valid, _mixed_radix_number(digits, radices))


def _write_ip(value: Column, digits: Column) -> Column:
    octets = zip_with(
        _fields(value),
        digits,
        lambda octet, digit: digit + _lookup_by_octet_width(octet, _OCTET_FLOORS),
    )
    return array_join(octets.cast("array<string>"), ".")


def date_format(layout: str) -> Format:
    """Build a ``Format`` for dates matching ``layout``, a pattern of delimited year, month and day fields.

    The year is ``yyyy``. ``MM`` and ``dd`` have two digits, ``M`` and ``d`` are formatted without a leading zero,
    and ``MMM`` and ``MMMM`` are abbreviated and full month names.
    """
    fields = _DATE_FIELD.findall(layout)

    def build_field_pattern(field: str) -> str:
        if field in _MONTH_NAMES:
            return f"(?=[A-Z])(?:{'|'.join(_MONTH_NAMES[field])})"
        return _DIGIT + "{1,2}" if len(field) == 1 else _DIGIT * len(field)

    def read(value: Column) -> Column:
        raw_values = regexp_extract_all(value, lit(_LETTER_OR_DIGIT + "+"), 0)
        date_parts = {
            field[0]: _read_date_field(field, raw_values[i])
            for i, field in enumerate(fields)
        }
        date = concat_ws(
            "-", date_parts["y"], date_parts["M"], date_parts["d"]
        ).try_cast("date")
        return let(date_diff(date, lit(_FIRST_DAY).cast("date")), _day_number)

    def write(_: Column, digits: Column) -> Column:
        date = date_add(
            lit(_FIRST_DAY).cast("date"), digits[0] * _DAY_RADICES[1] + digits[1]
        )
        return format_string(
            _DATE_FIELD.sub("%s", layout),
            *(_write_date_field(field, date) for field in fields),
        )

    pattern = _DATE_FIELD.sub(
        lambda match: build_field_pattern(match[0]), re.escape(layout)
    )
    return Format("date", pattern, read, write, after=r"(?![A-SU-Za-z0-9]|[.-][0-9])")


def _day_number(day: Column) -> Column:
    n_high, n_low = _DAY_RADICES
    return when(
        day.between(0, n_high * n_low - 1),
        _mixed_radix_number(array(floor(day / n_low), day % n_low), _DAY_RADICES),
    )


def _read_date_field(field: str, value: Column) -> Column:
    return (
        array_position(lit(_MONTH_NAMES[field]), value).cast("string")
        if field in _MONTH_NAMES
        else value
    )


def _write_date_field(field: str, date: Column) -> Column:
    date_part = {"y": year, "M": month, "d": F.day}[field[0]](date)
    if field in _MONTH_NAMES:
        return element_at(lit(_MONTH_NAMES[field]), date_part)
    return format_string(f"%0{len(field)}d", date_part)


def symbol_format(
    kind: str, pattern: str, varying: str, n_letters: int = 26, before: str = ""
) -> Format:
    """Build a ``Format`` that substitutes each character matching ``varying`` within its character class.

    Digits map to digits, and letters map to one of the first ``n_letters`` letters of the same case.
    """

    def extract_chars(value: Column) -> Column:
        return regexp_extract_all(value, lit(varying), 0)

    def get_ascii_base(char: Column) -> Column:
        return (
            when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))
        )

    def read(value: Column) -> Column:
        digits = transform(
            extract_chars(value), lambda char: F.ascii(char) - get_ascii_base(char)
        )
        radices = transform(
            extract_chars(value),
            lambda char: when(char >= "A", n_letters).otherwise(10),
        )
        return _mixed_radix_number(digits, radices)

    def write(value: Column, digits: Column) -> Column:
        new_chars = zip_with(
            extract_chars(value),
            digits,
            lambda char, digit: F.char(get_ascii_base(char) + digit),
        )
        return replace_matches(value, varying, new_chars)

    return Format(kind, pattern, read, write, before, after=f"(?!{_LETTER_OR_DIGIT})")


FORMATS = (
    symbol_format(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        varying=_LETTER_OR_DIGIT + "(?=.*@)",
    ),
    symbol_format(
        "access_key", "A[KS]IA[A-Z0-9]{16}", varying="(?<=.{4})" + _LETTER_OR_DIGIT
    ),
    symbol_format(
        "token",
        "[0-9A-Fa-f]{32,128}",
        varying=_LETTER_OR_DIGIT,
        n_letters=6,
        before=r"""(?=[0-9A-Fa-f]{32})(?<=(?i:token|secret|key|password)["']? ?[:=] ?["']?)""",
    ),
    Format(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _read_iban,
        _write_iban,
    ),
    Format(
        "card",
        "[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
        _read_card,
        _write_card,
    ),
    Format("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _read_ssn, _write_ssn),
    Format("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _read_ip, _write_ip),
    Format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+[1-9](?:[ -]?[0-9]){7,14}",
        _read_phone,
        _write_phone,
    ),
    date_format("yyyy-MM-dd"),
    date_format("yyyy/MM/dd"),
    date_format("MM/dd/yyyy"),
    date_format("dd.MM.yyyy"),
    date_format("M/d/yyyy"),
    date_format("d.M.yyyy"),
    date_format("MMMM d, yyyy"),
    date_format("MMM d, yyyy"),
    date_format("d MMMM yyyy"),
    date_format("d MMM yyyy"),
)
