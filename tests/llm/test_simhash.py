"""Tests that Golay bucket keys miss no links and near-duplicate groups match a brute-force comparison."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import count_rows
from tests.feeds import make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    Doc,
    as_doc,
    collect_and_check,
    documents,
    generate_text,
)
from timepoint.llm import golay
from timepoint.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from timepoint.settings import ROWS_PER_GROUP

DOCS = [
    *EDGE_CASE_DOCS,
    Doc(5, LONG_TEXT + " postscript"),
    *(
        Doc(10 + number, f"{generate_text(1, 400)} edition {number}")
        for number in range(40)
    ),
    *(
        Doc(
            100 + number,
            generate_text(2, 60).upper() if number % 2 else generate_text(2, 60),
        )
        for number in range(30)
    ),
    *(Doc(200 + number, generate_text(200 + number, 50)) for number in range(20)),
]


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def test_golay_word_has_one_or_six_indices_covering_all_neighbours(spark):
    base_words = [0, 2**23 - 1, *random.Random(1).sample(range(2**23), 60)]
    words_df = make_df(
        spark,
        "word bigint",
        [(word ^ mask,) for word in base_words for mask in golay.bit_flip_masks(23, 1)],
    )
    indices_by_word = dict(
        words_df.select("word", golay.codeword_indices(F.col("word"))).collect()
    )
    assert {len(set(indices)) for indices in indices_by_word.values()} == {1, 6}
    for word in base_words:
        assert {
            indices_by_word[word ^ mask][0] for mask in golay.bit_flip_masks(23, 1)
        } == set(indices_by_word[word])


@pytest.mark.parametrize(
    ("distance", "bucket_size"),
    [(1, 1000), (2, 1000), (2, 3), (3, 1000), (3, 12), (4, 1000)],
)
def test_links_are_valid_and_connect_all_pairs_within_hamming_distance(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1, 2**63}

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(400):
        fingerprints |= {
            base := rng.getrandbits(64),
            flip_random_bits(base, distance),
            flip_random_bits(base, distance + 1),
        }
    fingerprints |= {flip_random_bits(base, rng.randint(1, 4)) for _ in range(150)}

    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
    )
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for link in (
        fingerprint_links(fingerprints_df, distance, bucket_size).distinct().collect()
    ):
        a, b = (endpoint % 2**64 for endpoint in link)
        assert 0 < (a ^ b).bit_count() <= distance
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    assert components == brute_force.hamming_components(fingerprints, distance)


def test_groups_match_brute_force_with_skewed_duplicates(spark, configure):
    configure(ROWS_PER_GROUP.key, 20)
    component_ids = brute_force.component_ids(DOCS)
    assert (
        len(
            {
                brute_force.simhash(doc.text)
                for doc, component_id in zip(DOCS, component_ids)
                if component_id == 10
            }
        )
        > 3
    )
    expected = [
        (doc.doc_id, to_signed_int64(brute_force.simhash(doc.text)), component_id)
        for doc, component_id in zip(DOCS, component_ids)
    ]
    assert count_rows(near_duplicate_groups(documents(spark, DOCS))) == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    components = brute_force.hamming_components(
        (brute_force.simhash(doc.text) for doc in DOCS), 2
    )
    docs_by_component = defaultdict(list)
    for doc in DOCS:
        docs_by_component[components[brute_force.simhash(doc.text)]].append(doc)
    expected = [
        min(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id))
        for docs in docs_by_component.values()
    ]
    assert Counter(
        map(as_doc, collect_and_check(drop_near_duplicates(documents(spark, DOCS))))
    ) == Counter(expected)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
