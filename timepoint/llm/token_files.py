"""Store a tokenized corpus as Parquet list columns, laid out for selective reads.

``tokens/`` holds one file per shard, sorted by ``doc_id``. Each row stores a document's ``ids`` and their
``[offset, end)`` range within the shard. ``index/`` holds one row per shard with its global token offset,
and is written last. Document ids and offsets are sorted, so row group statistics and page indexes let readers skip
to a document or token range. Queries that only need offsets and lengths never scan the ``ids`` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint.llm.batches import slice_text_batches
from timepoint.llm.documents import valid_utf8_text
from timepoint.llm.tokens import Encoder

TOKENS_SCHEMA = "doc_id bigint, shard int, offset bigint, end bigint, ids array<int>"
INDEX_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, shard_start bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. Row groups are the unit of parallel reads, and pages of selective reads."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options. Parquet v2 delta-encodes integers when dictionary encoding is off."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize every row and write the ids to a new directory. Spark chooses the shard count unless ``shards`` is set.

    Null or empty texts encode to just the end token, and long texts are not truncated. Rows are sorted by id (nulls
    last), then by text hash, and duplicate rows are preserved. Empty input produces an empty corpus.
    Columns other than ``doc_id`` and ``text`` are ignored, regardless of name.
    """
    spark = docs.sparkSession
    broadcast_encoder = encoder.broadcast(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice in slice_text_batches(batch["text"]):
                ids = broadcast_encoder.value.encode(batch["text"][row_slice])
                offsets = ids.offsets.to_numpy().astype(np.int64) + tokens_written
                tokens_written = offsets[-1]
                passthrough_columns = {
                    name: batch[name][row_slice] for name in ("doc_id", "shard")
                }
                yield pa.record_batch(
                    {
                        **passthrough_columns,
                        "offset": offsets[:-1],
                        "end": offsets[1:],
                        "ids": ids,
                    }
                )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    sharded = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    sharded.mapInArrow(encode_shard, TOKENS_SCHEMA).write.options(
        **layout.options()
    ).parquet(f"{path}/tokens")

    index = (
        _read_raw_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_docs"),
            F.max("end").alias("n_tokens"),
        )
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    index.withColumn("shard_start", shard_start).write.parquet(f"{path}/index")


def _read_raw_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, which has one row per shard and therefore at most one per write task."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def _add_global_offsets(tokens_df: DataFrame, index: DataFrame) -> DataFrame:
    joined = tokens_df.join(F.broadcast(index.select("shard", "shard_start")), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "end - offset AS n_tokens", "ids"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's token ``ids``, token count (``n_tokens``) and global offset (``start``)."""
    return _add_global_offsets(_read_raw_tokens(spark, path), read_index(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return ``read_tokens`` rows clipped to the global range ``[start, end)``, scanning only the relevant pages."""
    index = read_index(spark, path)
    overlapping_shards = index.filter(
        f"greatest(shard_start, {start:d}) < least(shard_start + n_tokens, {end:d})"
    )
    shard = F.struct("shard", "shard_start")
    first, last = overlapping_shards.agg(F.min(shard), F.max(shard)).first()
    if first is None:
        return read_tokens(spark, path).limit(0)
    tokens_df = _read_raw_tokens(spark, path).filter(
        f"(shard > {first.shard} OR shard = {first.shard} AND end > {start - first.shard_start})"
        f" AND (shard < {last.shard} OR shard = {last.shard} AND offset < {end - last.shard_start})"
    )
    clipped_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - clipped_start
    ids = F.slice(
        "ids", (clipped_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return _add_global_offsets(tokens_df, index).withColumns(
        {"start": clipped_start, "n_tokens": length, "ids": ids}
    )
