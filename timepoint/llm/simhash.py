"""Near-duplicate detection using SimHash fingerprints, bucketed by Golay-code join keys.

Fingerprints are deduplicated first. The 64 bits are split into a ring with more segments than allowed bit errors, so
two matching fingerprints agree on some segment and differ in at most one bit of the next (the pigeonhole principle on
a ring: Qin and Xiao, "Pigeonring", 2018). A bucket key combines one raw segment with a codeword index of the next. Each
fingerprint is indexed under its own codeword, probes all nearby codewords, and is compared with those indexed there.
"""

from __future__ import annotations

from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.documents import (
    join_rows_by_key,
    document_key,
    unnest_row,
    text_or_empty,
)
from timepoint.llm.golay import codeword_indices, bit_flip_masks
from timepoint.operators.graph.islands import find_connected_components
from timepoint.operators.skew import salted_join_groups
from timepoint.scratch import pin, materialize_with_count

BITS, HASH_SEED = 64, 42
SHINGLE_WORDS, MAX_DISTANCE = 3, 2

# Maximum comparisons per probe and bucket key. Larger buckets are linked without pairwise comparisons.
BUCKET_SIZE = 256

# Number of shingles hashed and counted per block.
SHINGLE_BLOCK_SIZE = 65_535

BUCKET_COLUMNS = ["segment", "codeword"]


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the XXH64 hashes of the text's shingles, after ASCII lowercasing."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while block := b"".join(islice(hashes, SHINGLE_BLOCK_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, BITS)
        bit_counts = bit_counts + bits.sum(0, dtype=np.uint16)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash. Text shorter than a shingle counts as one shingle; text with no words hashes to 0."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def _add_bucket_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint, ``segment`` (index and bits) and ``codeword`` near the next segment."""
    n_segments = max(3, max_distance + 1)
    bounds = pairwise(BITS * index // n_segments for index in range(n_segments + 1))
    segments = [
        f"shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}"
        for low, high in bounds
    ]
    segment_pairs = ", ".join(
        f"struct(int(({bits}) * {n_segments} + {index}) AS segment, {segments[(index + 1) % n_segments]} AS following)"
        for index, bits in enumerate(segments)
    )
    segments_df = fingerprints.selectExpr(
        "fingerprint", f"inline(array({segment_pairs}))"
    )
    nearby_codewords = F.posexplode(codeword_indices(F.col("following"))).alias(
        "rank", "codeword"
    )
    return segments_df.select("fingerprint", "segment", nearby_codewords)


def _links_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges connecting the near-duplicate fingerprints of oversized buckets, with work linear in their number.

    Two near duplicates share a midpoint, obtained by flipping half of the differing bits in each. Linking all that share
    a midpoint to one representative preserves the connected components without enumerating every pair.
    """

    def expand_neighbors(radius: int) -> DataFrame:
        masks = (
            np.array(bit_flip_masks(BITS, radius), np.uint64).view(np.int64).tolist()
        )
        exploded = fingerprints.withColumn(
            "mask", F.explode(F.from_json(F.lit(str(masks)), "array<bigint>"))
        )
        return exploded.selectExpr(
            "fingerprint AS target", "fingerprint ^ mask AS point"
        )

    representatives = (
        expand_neighbors(max_distance // 2)
        .groupBy("point")
        .agg(F.min("target").alias("source"))
    )
    edges = expand_neighbors(max_distance - max_distance // 2).join(
        representatives.hint("merge"), "point"
    )
    return edges.filter("source != target").select("source", "target")


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return enough (``source``, ``target``) edges within Hamming distance ``max_distance`` to connect all such pairs.

    The input must be unique on ``fingerprint``.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("The distance must be from 0 to 4 bits.")
    probes = _add_bucket_keys(fingerprints, max_distance)
    indexed = probes.filter("rank = 0").select(
        *BUCKET_COLUMNS, F.col("fingerprint").alias("source")
    )
    bucket_counts = indexed.groupBy(*BUCKET_COLUMNS).count()
    hot_buckets, n_hot_buckets = materialize_with_count(
        bucket_counts.filter(F.col("count") > bucket_size).select(*BUCKET_COLUMNS)
    )

    def find_matching_pairs(index_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark estimates one key row per fingerprint and might otherwise broadcast them.
        candidate_pairs = index_df.hint("merge").join(
            probes.select(*BUCKET_COLUMNS, F.col("fingerprint").alias("target")),
            BUCKET_COLUMNS,
        )
        return candidate_pairs.filter(
            f"source < target AND bit_count(source ^ target) <= {max_distance}"
        ).select("source", "target")

    if not n_hot_buckets:
        return find_matching_pairs(indexed)
    hot_fingerprints = pin(
        probes.join(hot_buckets, BUCKET_COLUMNS, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return find_matching_pairs(
        indexed.join(hot_buckets, BUCKET_COLUMNS, "left_anti")
    ).unionByName(_links_by_midpoints(hot_fingerprints, max_distance))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return pin(
        docs.select(
            document_key(),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its connected component (``island``), ``first`` document and row count."""
    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key"))
    distinct = pin(
        fingerprints.groupBy("fingerprint").agg(
            first_doc.alias("first"), F.count("*").alias("rows")
        )
    )
    components = find_connected_components(
        *materialize_with_count(
            fingerprint_links(distinct.select("fingerprint"), max_distance)
        )
    )
    clustered = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return clustered.withColumn("island", F.coalesce("island", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts are hashed in full,
    and tied bits resolve to 0. Duplicate rows are preserved, and a component with only null ids has a null
    ``component_id``. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clustered = pin(_cluster_fingerprints(fingerprints, max_distance))
    component_ids = clustered.groupBy("island").agg(
        F.min("first.key.doc_id").alias("component_id"),
        F.count("*").alias("group_size"),
    )
    labeled = salted_join_groups(
        clustered, component_ids, ["island"], salt="fingerprint"
    )
    labeled = labeled.select(
        "fingerprint", "component_id", F.col("rows").alias("group_size")
    )
    return salted_join_groups(
        fingerprints, labeled, ["fingerprint"], salt="key"
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the smallest text hash, and
    identical rows are deduplicated.
    """
    clustered = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representatives = clustered.groupBy("island").agg(
        F.min("first")["key"].alias("key")
    )
    return unnest_row(
        join_rows_by_key(docs, representatives.select("key"), document_key())
    )
