"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each candidate is validated (Luhn checksum, IBAN check digits, octet range, calendar date), then
encrypted with a secret key to a valid value of the same format. Equal values get equal pseudonyms
across documents regardless of punctuation, and distinct values never collide. No mapping table is
stored or shuffled, and anyone with the key can restore the original values.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from functools import partial
from ipaddress import IPv6Address
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchlake.llm.batches import with_text_columns
from pitchlake.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_ORDINAL_ENDINGS = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Hex letters use separate alphabets so that a hexadecimal secret remains hexadecimal.
_SECRET_ALPHABETS = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)


def _apply_format(template: str, characters: str) -> str:
    """Replace the alphanumerics in `template` with `characters`, preserving punctuation."""
    replacements = iter(characters)
    return "".join(next(replacements) if char.isalnum() else char for char in template)


def _strip_non_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _match_case(reference: str, text: str) -> str:
    if reference.isupper():
        return text.upper()
    return text.lower() if reference.islower() else text


def _luhn_check_digit(payload: str) -> str:
    terms = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(term // 10 + term % 10 for term in terms) % 10)


def _pseudonymise_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    number = _strip_non_alphanumeric(match["value"])
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + cipher.text(number[1:-1], [digits], "card")
    return _apply_format(match["value"], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymise_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IBAN, preserving the country code."""
    number = _strip_non_alphanumeric(match["value"])
    country, account = number[:2], number[4:]
    if len(account) < 11 or _iban_check_digits(country, account) != number[2:4]:
        return None
    account = cipher.text(account, [digits, ascii_uppercase], f"iban {country}")
    return _apply_format(
        match["value"], country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(ssn: str) -> bool:
        area, group, serial = map(int, ssn.split("-"))
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid_ssn(ssn := match["value"]):
        return None
    while True:
        if is_valid_ssn(ssn := cipher.text(ssn, [digits], "ssn")):
            return ssn


def _pseudonymise_phone(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymise a phone number. The dialling prefix is outside `value`, so it is preserved."""
    return cipher.text(match["value"], [digits], "phone")


def _pseudonymise_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = match["value"].split(".")
    ranges = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    if any(int(octet) not in allowed for octet, allowed in zip(octets, ranges)):
        return None
    offsets = [allowed.index(int(octet)) for octet, allowed in zip(octets, ranges)]
    permuted = cipher.digits(offsets, list(map(len, ranges)), "ip_address")
    return ".".join(str(allowed[offset]) for allowed, offset in zip(ranges, permuted))


def _pseudonymise_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv6 address, preserving the first group (address type) and leading zeros."""
    try:
        IPv6Address(match["value"])
    except ValueError:
        return None
    prefix, *groups = match["value"].split(":")
    nonzero_groups = {
        i: group.lstrip("0") for i, group in enumerate(groups) if group.strip("0")
    }
    lower_bounds = [16 ** (len(group) - 1) for group in nonzero_groups.values()]
    offsets = [
        int(group, 16) - bound
        for group, bound in zip(nonzero_groups.values(), lower_bounds)
    ]
    permuted = cipher.digits(
        offsets, [15 * bound for bound in lower_bounds], "ipv6_address"
    )
    for i, bound, offset in zip(nonzero_groups, lower_bounds, permuted):
        groups[i] = f"{bound + offset:x}".zfill(len(groups[i]))
    return _match_case(match["value"], ":".join([prefix, *groups]))


def _pseudonymise_mac(match: re.Match, cipher: FeistelCipher) -> str:
    permuted = cipher.number(
        int(_strip_non_alphanumeric(match["value"]), 16), 1 << 48, "mac_address"
    )
    return _match_case(
        match["value"], _apply_format(match["value"], f"{permuted:012x}")
    )


def _pseudonymise_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date, mapping it to the same replacement date regardless of format."""
    raw_month = match["month"]
    month = (
        int(raw_month)
        if raw_month.isdigit()
        else _SHORT_MONTHS.index(raw_month[:3].title()) + 1
    )
    try:
        parsed_date = date(
            int(match["year"]), month, int(match["day"].rstrip(ascii_letters))
        )
    except ValueError:
        return None
    if not FIRST_DAY <= parsed_date <= LAST_DAY:
        return None
    parts = _format_date_parts(match, _permute_date(parsed_date, cipher))
    part_order = iter(sorted(parts, key=match.start))
    return re.sub("[0-9A-Za-z]+", lambda _: parts[next(part_order)], match["value"])


def _permute_date(original: date, cipher: FeistelCipher) -> date:
    """Permute a date, preserving whether day > 12, which alone disambiguates dates like 25/12."""
    min_ordinal = FIRST_DAY.toordinal()
    num_days = (LAST_DAY - FIRST_DAY).days + 1
    candidate = original
    while True:
        candidate = date.fromordinal(
            min_ordinal
            + cipher.number(candidate.toordinal() - min_ordinal, num_days, "date")
        )
        if (candidate.day > 12) == (original.day > 12):
            return candidate


def _format_date_parts(match: re.Match, new_date: date) -> dict[str, str]:
    """Format year, month and day with the match's padding, abbreviation, suffix and case."""
    old_month, old_day = match["month"], match["day"]
    if old_month.isdigit():
        width = min(len(old_month), len(old_day))
        month = f"{new_date.month:0{width}}"
    else:
        width = 2 if old_day.startswith("0") else 1
        # "May" is its own abbreviation. Treat it as abbreviated in 9-May-1984 or May. 9, 1984.
        is_short_may = old_month.title() == "May" and re.search("[-/.]", match["value"])
        month_names = (
            _SHORT_MONTHS
            if is_short_may or old_month.title() not in _MONTHS
            else _MONTHS
        )
        month = _match_case(old_month, month_names[new_date.month - 1])
    suffix = (
        ""
        if old_day.isdigit()
        else _match_case(old_day, _ORDINAL_ENDINGS.get(new_date.day, "th"))
    )
    return {
        "year": str(new_date.year),
        "month": month,
        "day": f"{new_date.day:0{width}}{suffix}",
    }


def _pseudonymise_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address, preserving its TLD and case. Hosts are mapped consistently."""
    user, _, domain = match["value"].lower().partition("@")
    host, _, tld = domain.rpartition(".")
    new_host = cipher.text(host, [digits, ascii_lowercase], "host")
    plaintext_host = new_host if cipher.inverse else host
    new_user = cipher.text(user, [digits, ascii_lowercase], f"user of {plaintext_host}")
    char_pairs = zip(match["value"], f"{new_user}@{new_host}.{tld}")
    return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)


def _pseudonymise_secret(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymise a secret in blocks so that the cost is linear in its length."""
    blocks = re.findall(".{1,256}", match["value"])
    return "".join(cipher.text(block, _SECRET_ALPHABETS, "secret") for block in blocks)


def _standalone_pattern(pattern: str, lookahead: str = r"(?!\w|[.-]\d)") -> str:
    """Wrap `pattern` in lookarounds so that it does not match inside a longer word or number."""
    return rf"(?<!\w)(?<!\d[.-]){pattern}{lookahead}"


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_NAMED_MONTH = rf"(?P<month>(?i:{'|'.join([*_MONTHS, 'Sept', *_SHORT_MONTHS])}))\.?"
_ORDINAL_DAY = r"(?P<day>\d\d?(?i:st|nd|rd|th)?)"
_DATE_LAYOUTS = (
    f"{_YEAR}(?P<gap>[-/]){_MONTH}(?P=gap){_DAY}",
    f"{_MONTH}(?P<gap>[-/]){_DAY}(?P=gap){_YEAR}",
    f"{_DAY}(?P<gap>[-/.]){_MONTH}(?P=gap){_YEAR}",
    f"{_ORDINAL_DAY}(?P<gap>[-/ ]){_NAMED_MONTH},?(?P=gap){_YEAR}",
    f"{_NAMED_MONTH} {_ORDINAL_DAY},? {_YEAR}",
)
# Global, link-local and private addresses. Require three or more groups to exclude x[2000::2].
_IPV6 = r"(?i:(?:[23][\da-f]{3}|fe80|f[cd][\da-f]{2})(?:::?[\da-f]{1,4}){2,7}(?:::)?)"
_MAC = r"(?<!\b[\dA-Fa-f]{2}:)[\dA-Fa-f]{2}(?::[\dA-Fa-f]{2}){5}"
_CARD_GROUPS = (
    r"\d{9,15}|(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5})"
)
_NORTH_AMERICAN_PHONE = r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
_EMAIL_ADDRESS = r"[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""

# (kind, pattern, replacement function) in precedence order. Only the `value` group is replaced.
_RULES: Sequence[tuple[str, str, Callable[[re.Match, FeistelCipher], str | None]]] = (
    (
        "card",
        _standalone_pattern(rf"(?P<value>[1-9]\d{{3}}(?:{_CARD_GROUPS}))"),
        _pseudonymise_card,
    ),
    (
        "iban",
        _standalone_pattern(
            r"(?P<value>[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)"
        ),
        _pseudonymise_iban,
    ),
    ("ssn", _standalone_pattern(r"(?P<value>\d{3}-\d\d-\d{4})"), _pseudonymise_ssn),
    (
        "phone",
        _standalone_pattern(rf"(?:\+?1[ .-]?)?(?P<value>{_NORTH_AMERICAN_PHONE})"),
        _pseudonymise_phone,
    ),
    (
        "phone",
        _standalone_pattern(
            r"\+(?:1|[2-9][ .-]?\d)(?P<value>(?:[ .()-]{0,2}\d){6,13})"
        ),
        _pseudonymise_phone,
    ),
    (
        "ip_address",
        _standalone_pattern(r"(?P<value>\d{1,3}(?:\.\d{1,3}){3})"),
        _pseudonymise_ipv4,
    ),
    (
        "ip_address",
        _standalone_pattern(f"(?P<value>{_IPV6})", r"(?!:?\w|\.\d)"),
        _pseudonymise_ipv6,
    ),
    (
        "mac_address",
        _standalone_pattern(f"(?P<value>{_MAC})", r"(?!:?\w)"),
        _pseudonymise_mac,
    ),
    *(
        (
            "date",
            _standalone_pattern(f"(?P<value>{layout})", r"(?![.-]?\d)"),
            _pseudonymise_date,
        )
        for layout in _DATE_LAYOUTS
    ),
    ("email", rf"(?<![\w%+-])(?P<value>{_EMAIL_ADDRESS})\b", _pseudonymise_email),
    (
        "secret",
        r"\b(?:AKIA|ASIA|gh[opsu]_)(?P<value>[A-Z\d]{16}|[A-Za-z\d]{36})\b",
        _pseudonymise_secret,
    ),
    (
        "secret",
        rf"{_SECRET_NAME}(?=[A-Za-z_+/-]{{0,64}}\d)(?P<value>[\w+/-]{{8,}})",
        _pseudonymise_secret,
    ),
)
KINDS = frozenset(kind for kind, _, _ in _RULES)

# Every rule requires one of these patterns, so text without them is skipped.
_PREFILTER_PATTERN = "[0-9@]|:[A-Fa-f]{0,4}:|AKIA|ASIA|gh[opsu]_"
_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, stop: bigint>>"
)


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace PII of the given `kinds` in `text`, and add a `spans` column locating the pseudonyms.

    Each span has a `kind` and zero-based `start` and `stop` code point offsets into the new text.
    Matches that fail validation are left unchanged. When matches overlap, the leftmost is used.
    Ambiguous dates such as 02/09/1984 are parsed month first. Null and empty texts are unchanged
    and have no spans, and duplicate rows get identical results.
    """
    return _apply_cipher(docs, FeistelCipher(key), kinds)


def depseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Reverse `pseudonymise`, given the same key and kinds.

    Formatting that the pseudonym could not preserve falls back to a default: 2/9/1984 restored from
    11/12/2001 is zero-padded, 9 Feb restored from 3 May gets the full month name, and hex letters
    restored from digits are lowercase.
    """
    return _apply_cipher(docs, FeistelCipher(key, inverse=True), kinds)


def _apply_cipher(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - KINDS:
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")
    rules = [
        (kind, re.compile(pattern, re.ASCII), partial(replace, cipher=cipher))
        for kind, pattern, replace in _RULES
        if kind in kinds
    ]

    def rewrite_batch(texts: pa.Array) -> dict[str, Sequence]:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        rewritten = [
            _rewrite_text(text, rules)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        new_texts = pa.array([text for text, _ in rewritten], texts.type)
        spans = (spans for _, spans in rewritten)
        return {
            "text": pc.replace_with_mask(texts, candidate_mask, new_texts),
            "spans": [
                next(spans) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
        }

    return with_text_columns(docs, _RESULT_SCHEMA, rewrite_batch)


def _rewrite_text(
    text: str, rules: list[tuple]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, stop, kind, pseudonym in _find_replacements(text, rules):
        write_pos += start - read_pos
        spans.append((kind, write_pos, write_pos + len(pseudonym)))
        parts += [text[read_pos:start], pseudonym]
        read_pos = stop
        write_pos = write_pos + len(pseudonym)
    return "".join([*parts, text[read_pos:]]), spans


def _find_replacements(
    text: str, rules: list[tuple]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, stop, kind, pseudonym) for valid, non-overlapping matches, left to right."""
    line_offset = 0
    for line in text.split("\n"):
        matches = []
        for kind, pattern, replace in (
            rules if re.search(_PREFILTER_PATTERN, line) else ()
        ):
            search_pos = 0
            while match := pattern.search(line, search_pos):
                pseudonym = replace(match)
                if pseudonym:
                    matches.append((match, kind, pseudonym))
                search_pos = match.end() if pseudonym else match.start() + 1
        last_stop = 0
        for match, kind, pseudonym in sorted(matches, key=lambda item: item[0].start()):
            start, stop = match.span("value")
            if start >= last_stop:
                yield line_offset + start, line_offset + stop, kind, pseudonym
                last_stop = stop
        line_offset += len(line) + 1
