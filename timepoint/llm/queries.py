"""Queries that run each corpus operator on a folder's full ``documents`` table and return a compact, auditable result.

Texts and token ids are reported as digests. Call the operators directly to get the full values.
"""

from __future__ import annotations

import logging
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm import pseudonyms
from timepoint.llm.documents import read_documents, text_or_empty
from timepoint.llm.exact_dedup import exact_duplicate_groups
from timepoint.llm.license_scan import scan_licenses
from timepoint.llm.line_dedup import drop_repeated_lines
from timepoint.llm.mixing import MixConfig, plan_mix
from timepoint.llm.packing import Payload, pack_documents
from timepoint.llm.quality import SCORE_SCHEMA, score_quality
from timepoint.llm.secret_scan import find_secrets
from timepoint.llm.simhash import near_duplicate_groups
from timepoint.llm.token_files import read_tokens, write_tokens
from timepoint.llm.tokens import Encoder
from timepoint.scratch import new_scratch_path

log = logging.getLogger(__name__)

RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)

BASIC_SECRETS = ["assign", "access", "hex"]

# Spark redacts config values whose key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.timepoint.pseudonymSecret"
PUBLIC_KEY = "not a secret"


def _compute_checksums(ids: pa.ListArray) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


# CRC-32 of the token ids, encoded as little-endian 32-bit integers.
CHECKSUM = Payload("ids_crc32", "bigint", _compute_checksums)


def _counts(kinds: Column, names: list[str]) -> list[Column]:
    total = F.size(kinds)
    return [
        (total - F.size(F.array_remove(kinds, name))).cast("bigint").alias(f"n_{name}")
        for name in names
    ]


def token_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the tokenized corpus, then read it back and return each document's offset, length and checksum."""
    path = output or new_scratch_path(spark, "corpus")
    write_tokens(read_documents(spark, folder), path, Encoder.load())

    def replace_ids_with_checksums(batches):
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                CHECKSUM.name, CHECKSUM.of(batch["ids"])
            )

    tokens_df = read_tokens(spark, path)
    return tokens_df.mapInArrow(
        replace_ids_with_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def line_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines dropped from each document as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = drop_repeated_lines(
        read_documents(spark, folder).select("doc_id", "text"), counted=True
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document and their shards, for a mix 1.5 times the corpus size."""
    return plan_mix(read_documents(spark, folder), RECIPE).report()


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest for the three basic kinds."""
    basic_spans = F.filter("secrets", lambda span: span["kind"].isin(BASIC_SECRETS))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *_counts(basic_spans["kind"], BASIC_SECRETS),
        F.sha2(format_spans(basic_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id to keep. The digest is for reporting only."""
    passthrough_columns = [
        "doc_id",
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    ]
    groups = exact_duplicate_groups(read_documents(spark, folder), passthrough_columns)
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, distances from the nearest language, and quality filter result."""
    return score_quality(read_documents(spark, folder)).select("doc_id", *SCORE_SCHEMA)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_documents(spark, folder), Encoder.load(), payload=CHECKSUM
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, their most restrictive terms, and the matching sentences."""
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id", "licenses", "terms", "license_sentences"
    )


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with its PII pseudonymized, and the number of replacements per PII kind."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s isn't set, so anyone can reverse these pseudonyms.",
            PSEUDONYM_KEY_SETTING,
        )
    pseudonymized = pseudonyms.pseudonymize(
        read_documents(spark, folder), key or PUBLIC_KEY
    )
    return pseudonymized.select(
        "doc_id", "text", *_counts(F.col("replaced"), list(pseudonyms.PII_KINDS))
    )
