"""Tests that pseudonymisation is format-preserving, consistent and reversible with the key.

All numbers, addresses, secrets and keys in this file are synthetic test data.
"""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from pitchlake.llm import jobs
from pitchlake.llm.feistel import FeistelCipher
from pitchlake.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    stored,
)
from tests.support import settings

KEY = b"a key made up for the test"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "192.0.2.17"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("email", "Sam.Doe7@mail.example.com"),
    ("secret", 'token = "0123456789abcdef0123"'),
    ("secret", "AKIA" + "EXAMPLE7" * 2),
    ("date", "29/02/1984"),
    ("date", "29-02-1984"),
    ("phone", "(202) 555 0143"),
]
NON_PII_VALUES = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-05-1120",
    "192.0.2.256 192.00.2.17 1.2.3.4.5",
    "1983-02-29 1492-10-12",
    "Version 2.0, page 12345, pi is 3.4111111111111111",
    "the secret: patience",
    "13/13/1984, 30 Feb 1984, Mayor 3, 1984",
    "x[2000::2] at 12:30:45, 2001:db8:1, 2001::db8::1, 01:02:03:04:05:06:07",
]


def pseudonymise_texts(spark, texts, key=KEY, **options):
    return collect_sorted_by_id(
        pseudonymise(make_documents(spark, texts), key, **options)
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    encrypted = [
        FeistelCipher(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(encrypted) == list(range(size))
    decrypted = [
        FeistelCipher(KEY, inverse=True).number(value, size, "tweak")
        for value in encrypted
    ]
    assert decrypted == list(range(size))


def test_rejects_short_keys_and_unknown_kinds(spark):
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonymise_texts(spark, [], b"short")
    with pytest.raises(ValueError, match="unknown kinds"):
        pseudonymise_texts(spark, [], kinds=["shoe_size"])


def test_pseudonyms_are_different_valid_values_in_the_same_format(spark):
    rows = pseudonymise_texts(spark, [value for _, value in PII_VALUES])
    for (kind, value), row in zip(PII_VALUES, rows):
        assert [span.kind for span in row.spans] == [kind]
        assert row.text != value and shape(row.text) == shape(value)
    (
        card,
        dashed_card,
        _,
        iban,
        _,
        phone,
        dotted_phone,
        _,
        address,
        iso_date,
        eu_date,
        us_date,
        *_,
    ) = (row.text for row in rows)
    luhn_digits = "".join(str(int(digit) * (2 - i % 2)) for i, digit in enumerate(card))
    assert sum(map(int, luhn_digits)) % 10 == 0 and card == dashed_card.replace("-", "")
    assert (
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97 == 1
    )
    assert re.sub(r"\D", "", phone) == "1" + dotted_phone.replace(
        ".", ""
    ) and ip_address(address)
    assert f"{date.fromisoformat(iso_date):%d.%m.%Y %m/%d/%Y}" == f"{eu_date} {us_date}"


def test_pseudonyms_are_consistent_across_documents_and_differ_by_key(spark):
    texts = [f"{prose(seed, 5)} 1984-02-09" for seed in range(6)] + ["9 February 1984"]
    *iso_texts, long_date = (row.text for row in pseudonymise_texts(spark, texts))
    assert {text[-10:] for text in iso_texts} == {
        f"{datetime.strptime(long_date, '%d %B %Y'):%F}"
    }
    assert pseudonymise_texts(spark, texts, KEY[::-1])[-1].text != long_date


def test_date_pseudonyms_are_consistent_across_formats(spark):
    formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%d-%b-%Y",
        "%b. %d %Y",
        "%d %B, %Y",
        "%d/%m/%Y",
    ]
    days = [date(1984, 1, 1) + timedelta(7 * week) for week in range(60)]
    # DD/MM/YYYY is only distinguishable from MM/DD/YYYY when the day is greater than 12.
    cases = [
        (day, fmt)
        for day in days
        for fmt in (formats if day.day > 12 else formats[:-1])
    ]
    pseudonymised_df = pseudonymise(
        make_documents(spark, [format(*case) for case in cases]), KEY
    )

    def parse_dates(df):
        texts = (row.text for row in collect_sorted_by_id(df))
        return [
            datetime.strptime(text, fmt).date() for text, (_, fmt) in zip(texts, cases)
        ]

    originals = [day for day, _ in cases]
    pseudonyms = parse_dates(pseudonymised_df)
    assert len(set(zip(originals, pseudonyms))) == len(set(pseudonyms)) == len(days)
    assert all(day != pseudonym for day, pseudonym in zip(originals, pseudonyms))
    assert parse_dates(depseudonymise(pseudonymised_df, KEY)) == originals


def test_dates_preserve_case_ordinal_suffixes_and_unpadded_format(spark):
    texts = ["1984-02-03", "2/3/1984", "3RD FEBRUARY 1984", "feb 3rd, 1984"]
    iso_date, *other_dates = (row.text for row in pseudonymise_texts(spark, texts))
    day = date.fromisoformat(iso_date)
    ordinal = f"{day.day}{({1: 'st', 2: 'nd', 3: 'rd'}).get(day.day, 'th')}"
    assert other_dates == [
        f"{day.month}/{day.day}/{day.year}",
        f"{ordinal} {day:%B %Y}".upper(),
        f"{day:%b} {ordinal}, {day.year}".lower(),
    ]


def test_ipv6_and_mac_pseudonyms_are_valid_and_consistent_across_notations(spark):
    address = ip_address("2001:db8::8a2e:370:7334")
    texts = [
        str(address),
        address.exploded.upper(),
        "00:00:5e:00:53:af",
        "00:00:5E:00:53:AF",
    ]
    texts += ["aa:bb:cc:dd:ee:ff", "fe80::1ff:fe23:4567", "2001:db8:85a3::"]
    pseudonymised_df = pseudonymise(make_documents(spark, texts), KEY)
    compressed, exploded, lower_mac, upper_mac, *_ = pseudonyms = [
        row.text for row in collect_sorted_by_id(pseudonymised_df)
    ]
    assert (
        ip_address(compressed) == ip_address(exploded)
        and lower_mac.upper() == upper_mac != lower_mac
    )
    assert all(
        text != pseudonym and len(text) == len(pseudonym)
        for text, pseudonym in zip(texts, pseudonyms)
    )
    assert [
        row.text for row in collect_sorted_by_id(depseudonymise(pseudonymised_df, KEY))
    ] == texts


def test_non_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [*NON_PII_VALUES, *EDGE_CASE_TEXTS, "1" * 100_000, "a." * 50_000 + "@"]
    assert [(row.text, row.spans) for row in pseudonymise_texts(spark, texts)] == [
        (t, []) for t in texts
    ]


def test_only_pii_spans_change_and_round_trip_restores_them(spark):
    values = [value for _, value in PII_VALUES]
    texts = [
        " ".join(values),
        "é🙂 " + "!!\n".join(values),
        f"{prose(1, 100_000)} {values[0]}.",
    ]
    pseudonymised_df = pseudonymise(make_documents(spark, texts), KEY)
    rows = collect_sorted_by_id(pseudonymised_df)
    assert [len(row.spans) for row in rows] == [len(values), len(values), 1]
    for text, row in zip(texts, rows):
        span_positions = {i for span in row.spans for i in range(span.start, span.stop)}
        assert {i for i in range(len(text)) if text[i] != row.text[i]} <= span_positions
    assert [
        row.text for row in collect_sorted_by_id(depseudonymise(pseudonymised_df, KEY))
    ] == texts


def test_pseudonymises_only_selected_kinds(spark):
    (row,) = pseudonymise_texts(spark, ["192.0.2.17 on 1984-02-29"], kinds=["date"])
    assert row.text.startswith("192.0.2.17 on ") and row.spans == [("date", 14, 24)]


def test_job_replaces_pii_using_key_from_session_config(spark, medium_data):
    texts = stored(medium_data, "documents", "text")
    with settings(spark, {jobs.PSEUDONYM_SETTING: KEY.decode()}):
        pseudonymised_df = jobs.pseudonymised_texts(spark, medium_data)
    pii_pattern = re.compile(r"\S+@\S+|\d+(?:\.\d+){3}|\(\d+\) \d+-\d+")
    matches = [
        (value, row)
        for row in pseudonymised_df.collect()
        for value in pii_pattern.findall(texts[row[0]])
    ]
    assert len(matches) > 20 and not any(value in row.text for value, row in matches)
    assert [
        row.text for row in collect_sorted_by_id(depseudonymise(pseudonymised_df, KEY))
    ] == list(texts.values())
