"""Format-preserving pseudonymization of personally identifiable information (PII).

A value that passes validation for its PII type is replaced with another valid value of the same
format using a keyed Feistel permutation. The mapping is deterministic across documents and runs,
regardless of separators, and needs no lookup table or shuffle.
"""

import datetime
import ipaddress
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playshelf.llm.feistel import Permutation
from playshelf.llm.tasks import with_arrow_columns, sanitize_utf8

# Dates are permuted within this 200-year range.
_DATE_ORDINAL_RANGE = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)

# Month names for each supported language.
_ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
).split()
_FRENCH_MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
_SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()

# Patterns for dates with a named month, each mapped to the month names it uses.
_ORDINAL_SUFFIX = "(?:st|nd|rd|th)"
_ENGLISH_DATE = (
    rf"MONTH \d\d?{_ORDINAL_SUFFIX}?, \d{{4}}|\d\d?{_ORDINAL_SUFFIX}? MONTH \d{{4}}"
)
_MONTHS_BY_DATE_PATTERN = {
    template.replace("MONTH", f"(?:{'|'.join(months)})"): months
    for template, months in [
        (_ENGLISH_DATE, _ENGLISH_MONTHS),
        (_ENGLISH_DATE, [name[:3] for name in _ENGLISH_MONTHS]),
        (r"\d\d?\. MONTH \d{4}", _GERMAN_MONTHS),
        (r"\d\d? MONTH \d{4}", _FRENCH_MONTHS),
        (r"\d\d? de MONTH de \d{4}", _SPANISH_MONTHS),
    ]
}
_DATE_PART = re.compile(rf"(\d+|\w{{3,}})({_ORDINAL_SUFFIX}?)")

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_LISTED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# IPv4 octets keep their digit count, and hexadecimal secrets stay hexadecimal.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SECRET_ALPHABETS = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
)
_SECRET_BLOCK_SIZE = 64
_SECRET_LABEL = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?[ \t]{0,8}[=:][ \t]{0,8}[\"']?"
)
_KEY_PREFIX = "(?:AKIA|ASIA)"


def _pseudonymize_card(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a Luhn-valid card number, preserving the first digit (the card type)."""
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = permutation.string(
        number[:-1], [number[0]] + [digits] * (len(number) - 2), "card"
    )
    return _replace_alphanumerics(value, payload + _luhn_check_digit(payload))


def _pseudonymize_iban(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize an IBAN with valid check digits, preserving the country code."""
    compact = value.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(compact) < 15 or _iban_check_digits(country, account) != check_digits:
        return None
    account = permutation.string(
        account, _select_alphabets(account, digits, ascii_uppercase), country
    )
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a valid SSN: no part is all zeros, and the area is below 900 and not 666."""
    is_valid_ssn = re.compile("(?!000|666|9)...(?!00)..(?!0000)....").fullmatch
    number = _extract_digits(value)
    if not is_valid_ssn(number):
        return None
    while not is_valid_ssn(
        number := permutation.string(number, [digits] * 9, "social security")
    ):
        pass
    return _replace_alphanumerics(value, number)


def _pseudonymize_phone(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a phone number.

    Valid North American area and exchange codes stay valid. Other numbers keep their first two
    digits.
    """
    number = _extract_digits(value)
    if not value.startswith("+") or (len(number) == 11 and number[0] == "1"):
        alphabets = [digits] * 10
        alphabets[0], alphabets[3] = _select_alphabets(
            number[-10] + number[-7], digits[:2], digits[2:]
        )
        return _replace_alphanumerics(
            value, number[:-10] + permutation.string(number[-10:], alphabets, "phone")
        )
    alphabets = [*number[:2]] + [digits] * (len(number) - 2)
    return _replace_alphanumerics(
        value, permutation.string(number, alphabets, "foreign phone")
    )


def _pseudonymize_ipv4(value: str, permutation: Permutation) -> str | None:
    octets = value.split(".")
    if any(int(octet) not in _OCTET_RANGES[len(octet)] for octet in octets):
        return None
    alphabets = ["".join(map(chr, _OCTET_RANGES[len(octet)])) for octet in octets]
    packed = permutation.string(
        "".join(chr(int(octet)) for octet in octets), alphabets, "address"
    )
    return ".".join(str(ord(octet)) for octet in packed)


def _pseudonymize_ipv6(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a public IPv6 address, preserving the first digit.

    Zeros are also preserved, because compressed notation may omit them.
    """
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    nibbles = re.sub("[0:]", "", value[1:].lower())
    new_chars = iter(
        permutation.string(
            nibbles, _select_alphabets(nibbles, digits[1:], "abcdef"), "long address"
        )
    )

    def replace_digit(match: re.Match) -> str:
        return next(new_chars).upper() if match[0].isupper() else next(new_chars)

    return value[0] + re.sub("[^0:]", replace_digit, value[1:])


def _pseudonymize_date(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a valid calendar date.

    Year-last dates with slashes or dashes are parsed month-first unless the first field exceeds 12.
    """
    months = next(
        (
            m
            for pattern, m in _MONTHS_BY_DATE_PATTERN.items()
            if re.fullmatch(pattern, value)
        ),
        [],
    )
    parts = [part for part, _ in _DATE_PART.findall(value)]
    ambiguous_format = re.match(r"\d\d?[/-]", value)
    inferred_day_first = ambiguous_format and int(parts[0]) > 12
    if parts[0].isdigit() and len(parts[0]) == 4:
        order = ("year", "month", "day")
    elif parts[0] in months or (ambiguous_format and not inferred_day_first):
        order = ("month", "day", "year")
    else:
        order = ("day", "month", "year")
    numbers = [
        months.index(part) + 1 if part in months else int(part) for part in parts
    ]
    try:
        index = _DATE_ORDINAL_RANGE.index(
            datetime.date(**dict(zip(order, numbers))).toordinal()
        )
    except ValueError:
        return None
    while True:
        index = permutation.number(index, len(_DATE_ORDINAL_RANGE), "date")
        new_date = datetime.date.fromordinal(_DATE_ORDINAL_RANGE[index])
        if new_date.day > 12 or not inferred_day_first:
            break
    fields = iter(order)

    def replace_field(match: re.Match) -> str:
        number = getattr(new_date, next(fields))
        if match[0] in months:
            return months[number - 1]
        if match[2]:
            return _format_ordinal(number)
        return str(number).zfill(0 if months and match[0][0] != "0" else len(match[0]))

    return _DATE_PART.sub(replace_field, value)


def _pseudonymize_email(value: str, permutation: Permutation) -> str:
    """Permute everything before the top-level domain, case-insensitively."""
    prefix, _, tld = value.rpartition(".")
    lowered = prefix.lower()
    permuted = permutation.string(
        lowered, _select_alphabets(lowered, digits, ascii_lowercase), "email"
    )
    return (
        "".join(b.upper() if a.isupper() else b for a, b in zip(prefix, permuted))
        + "."
        + tld
    )


def _pseudonymize_secret(value: str, permutation: Permutation) -> str:
    label = re.match(f"{_SECRET_LABEL}|{_KEY_PREFIX}", value)[0]
    blocks = (
        value[i : i + _SECRET_BLOCK_SIZE]
        for i in range(len(label), len(value), _SECRET_BLOCK_SIZE)
    )
    return label + "".join(
        permutation.string(
            block, _select_alphabets(block, *_SECRET_ALPHABETS), "secret"
        )
        for block in blocks
    )


# Maps each PII type to its regex and the function that validates and pseudonymizes a match.
PII_TYPES: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (
        r"[\w.%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "secret": (
        rf"{_KEY_PREFIX}[A-Z\d]{{16}}"
        rf"|{_SECRET_LABEL}(?=[^\s\d]{{0,256}}\d)[\w+/.~!@#$%^&*-]{{6,}}",
        _pseudonymize_secret,
    ),
    "iban": (
        rf"(?=[A-Z]{{2}}\d\d)(?:{_LISTED_IBAN}"
        r"|....(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?))",
        _pseudonymize_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ip_address": (r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)", _pseudonymize_ipv4),
    "ipv6_address": (
        r"[23][A-Fa-f\d]{3}(?:::?[A-Fa-f\d]{1,4}){2,7}",
        _pseudonymize_ipv6,
    ),
    "social_security": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
        r"|\+1(?:[ .()-]{0,2}\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}"
        rf"|\d\d-\d\d-\d{{4}}|{'|'.join(_MONTHS_BY_DATE_PATTERN)}",
        _pseudonymize_date,
    ),
}

# A match must not be adjacent to a letter or digit, except that a date may be followed by a time.
_PII_PATTERN = re.compile(
    r"(?<![A-Za-z\d])(?:"
    + "|".join(
        f"(?P<{pii_type}>{pattern})" for pii_type, (pattern, _) in PII_TYPES.items()
    )
    + r")(?:(?![A-Za-z\d])|(?=T\d\d:))",
    re.ASCII,
)
_PII_PREFILTER = f"[0-9@]|{_KEY_PREFIX}"


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymize all `PII_TYPES` values in `text` and add n_pseudonyms and pseudonyms columns.

    `pseudonyms` lists the kind, start and end of each replacement, with character offsets into the
    new text. Values that fail validation are left unchanged. With the same key, `restore` reverses
    the replacement, although a date's leading zeros and month abbreviation may differ. Null text
    stays null and has no pseudonyms. Rows are processed independently, so duplicate rows stay
    identical. Other columns are preserved unless their name collides with an output column.
    """
    permutation = Permutation(key, inverse=restore)

    def pseudonymize_batch(texts: pa.Array):
        is_candidate = pc.match_substring_regex(texts, _PII_PREFILTER).fill_null(False)
        new_texts, spans = [], [()] * len(texts)
        for row in np.flatnonzero(is_candidate):
            new_text, spans[row] = pseudonymize_text(texts[row].as_py(), permutation)
            new_texts.append(new_text)
        texts = pc.replace_with_mask(
            texts, is_candidate, pa.array(new_texts, texts.type)
        )
        return texts, [len(row_spans) for row_spans in spans], spans

    spans_type = "array<struct<kind: string, start: int, end: int>>"
    schema = f"text string, n_pseudonyms long, pseudonyms {spans_type}"
    return with_arrow_columns(docs, pseudonymize_batch, schema, sanitize_utf8("text"))


def pseudonymize_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and a (PII type, start, end) span for each replacement."""
    segments, spans = [], []
    last_end = position = length_delta = 0
    while match := _PII_PATTERN.search(text, position):
        pseudonym = PII_TYPES[match.lastgroup][1](match[0], permutation)
        if pseudonym is None:
            position = match.start() + 1
            continue
        segments += [text[last_end : match.start()], pseudonym]
        start = match.start() + length_delta
        spans.append((match.lastgroup, start, start + len(pseudonym)))
        length_delta += len(pseudonym) - len(match[0])
        last_end = position = match.end()
    return "".join(segments) + text[last_end:], spans


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _select_alphabets(value: str, *alphabets: str) -> list[str]:
    """Return each character's alphabet. A character in none gets its own, so it is preserved."""
    return [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in value
    ]


def _replace_alphanumerics(value: str, replacements: str) -> str:
    """Replace the letters and digits in `value`, preserving its separators."""
    new_chars = iter(replacements)
    return "".join(next(new_chars) if char.isalnum() else char for char in value)


def _format_ordinal(day: int) -> str:
    suffixes = {} if 10 < day < 20 else {1: "st", 2: "nd", 3: "rd"}
    return f"{day}{suffixes.get(day % 10, 'th')}"


def _luhn_check_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in account + country + "00"))
    return f"{98 - number % 97:02d}"
