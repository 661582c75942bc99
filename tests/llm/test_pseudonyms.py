"""Tests that pseudonyms are valid, format-preserving, consistent and reversible. All PII here is synthetic."""

import ipaddress
import re
from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.feeds import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    Doc,
    as_doc,
    collect_and_check,
    documents,
)
from timepoint.llm.feistel import permuted
from timepoint.llm.pseudonyms import pseudonymize, reidentify

# Synthetic values and well-known test numbers from banks and card networks.
PII_VALUES_BY_KIND = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
        "4222222222222",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "667-01-0001"],
    "ip": ["192.0.2.17", "0.10.99.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"],
    "email": ["ann.lee78@mail3.example.com", "Ann.Lee78@Mail3.Example.com", "a@b.org"],
}
LOOKALIKES = (
    "4111111111111112 DE88370400440532013000 666-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5 2023-02-29 1899-12-31 "
    "13/13/2000 0000-00-00 0.4111111111111111 ab4111111111111111 v2.0 1234567 ann@localhost 41111111111111111111111"
)
ALL_PII_VALUES = [value for values in PII_VALUES_BY_KIND.values() for value in values]
DOCS = [
    *EDGE_CASE_DOCS,
    *(Doc(*row) for row in enumerate(ALL_PII_VALUES)),
    Doc(100, "😀 " + " ".join(ALL_PII_VALUES) + "."),
    Doc(101, LOOKALIKES),
    Doc(102, f"{LONG_TEXT} ({ALL_PII_VALUES[0]}) 1984-02-29T10:00"),
]


def digits(value):
    return re.sub(r"\D", "", value)


def format_mask(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def day(value):
    return datetime.strptime(
        value,
        "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else "%m/%d/%Y",
    )


VALIDATORS = {
    "card": lambda value: sum(
        sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(digits(value)[::-1])
    )
    % 10
    == 0,
    "iban": lambda value: int(
        "".join(str(int(c, 36)) for c in (value[4:] + value[:4]).replace(" ", ""))
    )
    % 97
    == 1,
    "ssn": lambda value: re.fullmatch(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", value),
    "ip": ipaddress.ip_address,
    "phone": lambda value: not value.startswith("+") or value.startswith(("+1", "+44")),
    "date": lambda value: 1900 <= day(value).year <= 2099,
    "email": lambda value: value.endswith((".com", ".org")),
}


def test_feistel_network_is_an_invertible_keyed_permutation(spark):
    domain = [list(values) for values in product(range(3), range(10), range(7))]

    def permute(values, key, inverse=False):
        return permuted(values, F.lit([3, 10, 7]), F.lit(key), inverse)

    values = F.array("a", "b", "c")
    domain_df = make_df(spark, "a bigint, b bigint, c bigint", domain)
    encrypted = permute(values, "one")
    original, with_key_one, with_key_two, decrypted = zip(
        *domain_df[
            values, encrypted, permute(values, "two"), permute(encrypted, "one", True)
        ].collect()
    )
    assert (
        sorted(with_key_one) == sorted(with_key_two) == domain and decrypted == original
    )
    assert (
        sum(a == b for a, b in zip(original, with_key_one))
        < 8
        > sum(a == b for a, b in zip(with_key_one, with_key_two))
    )


@pytest.fixture(scope="module")
def rewritten(spark):
    return collect_and_check(pseudonymize(documents(spark, DOCS), "a test key"))


@pytest.fixture(scope="module")
def alias(rewritten):
    return {
        ALL_PII_VALUES[row["doc_id"]]: row["text"]
        for row in rewritten
        if row["doc_id"] in range(len(ALL_PII_VALUES))
    }


def test_replaces_each_value_with_valid_pseudonym_in_same_format(alias):
    for kind, values in PII_VALUES_BY_KIND.items():
        for value in values:
            assert (
                alias[value] != value
                and format_mask(alias[value]) == format_mask(value)
                and VALIDATORS[kind](alias[value])
            )


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten, alias):
    rows_by_id = {row["doc_id"]: row for row in rewritten}
    assert (
        rows_by_id[100]["text"]
        == "😀 " + " ".join(alias[value] for value in ALL_PII_VALUES) + "."
    )
    assert rows_by_id[100]["replaced"] == [
        kind for kind, values in PII_VALUES_BY_KIND.items() for _ in values
    ]
    assert (
        rows_by_id[102]["text"]
        == f"{LONG_TEXT} ({alias[ALL_PII_VALUES[0]]}) {alias['1984-02-29']}T10:00"
    )
    for kind, normalize in (("card", digits), ("iban", digits), ("email", str.lower)):
        assert (
            len({normalize(alias[value]) for value in PII_VALUES_BY_KIND[kind][:2]})
            == 1
        )
    assert (
        len({digits(alias[value])[-10:] for value in PII_VALUES_BY_KIND["phone"][:3]})
        == 1
    )
    assert len({day(alias[value]) for value in PII_VALUES_BY_KIND["date"][:3]}) == 1


def test_documents_without_pii_are_unchanged(rewritten):
    assert Counter(as_doc(row) for row in rewritten if not row["replaced"]) == Counter(
        [*EDGE_CASE_DOCS, Doc(101, LOOKALIKES)]
    )


def test_reidentify_restores_original_documents(spark, rewritten):
    restored = collect_and_check(
        reidentify(documents(spark, map(as_doc, rewritten)), "a test key")
    )
    assert Counter(map(as_doc, restored)) == Counter(DOCS)


def test_empty_input(spark):
    assert collect_and_check(pseudonymize(documents(spark, []), "a test key")) == []


def test_textual_and_numeric_dates_get_same_pseudonym(spark):
    def format_date_variants(date):
        return f"{date:%Y-%m-%d}, {date:%Y/%m/%d}, {date.day} {date:%B %Y} or {date:%B} {date.day}, {date.year}."

    texts = [
        format_date_variants(datetime(1901 + 16 * month, month, 1 + 5 * month % 28))
        for month in range(1, 13)
    ]
    invalid_dates = "30 February 2020, April 31, 1999, May 5, 1850 and May 2020"
    pseudonymized_df = pseudonymize(
        documents(spark, enumerate([invalid_dates, *texts])), "key"
    )
    rows = sorted(pseudonymized_df.select("doc_id", "text").collect())
    assert [row.text for row in rows] == [
        invalid_dates,
        *(format_date_variants(day(row.text[:10])) for row in rows[1:]),
    ]
    assert len({row.text for row in rows} - set(texts)) == len(rows)
    restored = sorted(
        reidentify(documents(spark, rows), "key").select("doc_id", "text").collect()
    )
    assert [row.text for row in restored] == [invalid_dates, *texts]
