"""Storage layer for the star schema.

Stop times and trips share the same bucketing on trip id, so joins between them and per-trip windows need no shuffle.
One task reads a whole bucket, so rows with a hot trip id (often null) are stored separately in splittable files.
Every table is sorted by its key, and other lookup columns have Bloom filters.

Builds alternate between two slots. The manifest is written last, and readers open the latest build that has one,
so a failed rebuild leaves the last successful build intact. No metastore is required.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import format_service_time
from timepoint.operators.relational import union_all
from timepoint.operators.skew import profile_keys, sample_for_skew
from timepoint.scratch import run_concurrently
from timepoint.settings import TASK_ROWS
from timepoint.sources.files import qualify_path, read_json, write_json
from timepoint.sources.schemas import WAREHOUSE_SCHEMAS, to_ddl

# Bucket size as a multiple of the target rows per task, to avoid small files. One task sorts and reads a whole bucket.
PORTIONS_PER_BUCKET = 5

SLOTS = ("even", "odd")

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """A table's sort ``order``, whether it is bucketed by the first sort column, and its Bloom filter ``lookups``.

    ``times`` pairs each time string column with its corresponding seconds column.
    """

    order: tuple[str, ...]
    bucketed: bool = False
    lookups: tuple[str, ...] = ()
    times: tuple[tuple[str, str], ...] = ()

    @property
    def options(self) -> dict[str, bool | str]:
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": True for column in self.lookups
        }
        return {
            **bloom_options,
            "parquet.bloom.filter.adaptive.enabled": True,
            "compression": "zstd",
        }

    def in_buckets(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition by the bucket key. Time strings are shuffled only if they can't be rebuilt from their seconds."""
        formatted = {
            name: format_service_time(seconds_col) for name, seconds_col in self.times
        }
        overrides = {
            name: F.when(~F.col(name).eqNullSafe(expr), F.struct(name))
            for name, expr in formatted.items()
        }
        restored = {
            name: F.when(F.isnull(name), expr).otherwise(F.col(name)[name])
            for name, expr in formatted.items()
        }
        return (
            df.withColumns(overrides)
            .repartition(num_buckets, self.order[0])
            .withColumns(restored)
        )


TABLE_LAYOUTS = {
    "dim_stops": TableLayout(("stop_id",)),
    "dim_routes": TableLayout(("route_id",)),
    "dim_calendar": TableLayout(("service_id",)),
    "dim_trips": TableLayout(("trip_id",), bucketed=True, lookups=("route_id",)),
    "fact_stop_times": TableLayout(
        ("trip_id", "stop_sequence"),
        bucketed=True,
        lookups=("stop_id",),
        times=(("arrival_time", "arrival_sec"), ("departure_time", "departure_sec")),
    ),
}


@dataclass(frozen=True, order=True)
class BuildManifest:
    """Metadata for a warehouse build. ``token`` is unique to each build."""

    number: int
    token: str
    tables: list[str]
    buckets: int
    has_hot_trips: bool

    @property
    def slot(self) -> str:
        return SLOTS[self.number % len(SLOTS)]

    def parts(self, name: str) -> list[str]:
        """Return a table's directory names, with the hot-trip directory last if there is one."""
        return (
            [name, f"{name}_hot"]
            if self.has_hot_trips and TABLE_LAYOUTS[name].bucketed
            else [name]
        )


@dataclass(frozen=True)
class Warehouse:
    """A completed warehouse build."""

    spark: SparkSession
    folder: str
    build: BuildManifest

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Warehouse:
        if (build := _find_latest_build(spark, folder)) is None:
            raise FileNotFoundError(
                f"There is no completely written warehouse in {folder}."
            )
        return cls(spark, folder, build)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: union_all(parts) for name, parts in self._parts.items()}

    def per_trip(self, transform: Callable[[Tables], DataFrame]) -> DataFrame:
        """Apply a per-trip transformation. Hot trips are processed separately to preserve bucketing for the rest."""
        part_indices = (0, -1) if self.build.has_hot_trips else (0,)
        return union_all(
            transform({name: parts[i] for name, parts in self._parts.items()})
            for i in part_indices
        )

    def publish(self, database: str) -> None:
        """Register the tables in ``database`` for all sessions sharing the catalog. Later builds publish there too."""
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} can't be the name of a database.")
        write_json(
            self.spark, _get_publish_marker_path(self.folder), {"database": database}
        )
        storage_db = f"{database}_storage"
        catalog_path = qualify_path(self.spark, f"{self.folder}/catalog")
        for db_name in (database, storage_db):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {db_name} LOCATION {{home}}",
                home=catalog_path,
            )
        for name in self.build.tables:
            catalog_names = {
                part: f"{storage_db}.{part}_{self.build.token}"
                for part in self.build.parts(name)
            }
            for part, catalog_name in catalog_names.items():
                self._declare(catalog_name, name, part)
            view_sql = " UNION ALL ".join(
                f"SELECT * FROM {catalog_name}"
                for catalog_name in catalog_names.values()
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {view_sql}")

    @cached_property
    def _parts(self) -> dict[str, list[DataFrame]]:
        return {
            name: [self._open(name, part) for part in self.build.parts(name)]
            for name in self.build.tables
        }

    def _path(self, part: str) -> str:
        return qualify_path(
            self.spark, f"{self.folder}/warehouse/{self.build.slot}/{part}"
        )

    def _declare(self, catalog_name: str, name: str, part: str) -> None:
        order, bucket_spec = TABLE_LAYOUTS[name].order, ""
        if _is_bucketed(part):
            bucket_spec = f"CLUSTERED BY ({order[0]}) SORTED BY ({', '.join(order)}) INTO {self.build.buckets} BUCKETS"
        table_ddl = f"{catalog_name} ({to_ddl(WAREHOUSE_SCHEMAS[name])}) USING parquet {bucket_spec}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_ddl} LOCATION {{path}}",
            path=self._path(part),
        )

    def _open(self, name: str, part: str) -> DataFrame:
        if not _is_bucketed(part):
            return self.spark.read.schema(to_ddl(WAREHOUSE_SCHEMAS[name])).parquet(
                self._path(part)
            )
        with _temp_catalog_table(self.spark, name) as catalog_name:
            self._declare(catalog_name, name, part)
            return self.spark.table(catalog_name)

    def _write(self, name: str, part: str, df: DataFrame) -> None:
        layout = TABLE_LAYOUTS[name]
        num_buckets = self.build.buckets
        path = self._path(part)
        key = layout.order[0]
        if _is_bucketed(part):
            writer = (
                layout.in_buckets(df, num_buckets)
                .write.bucketBy(num_buckets, key)
                .sortBy(*layout.order)
            )
            with _temp_catalog_table(self.spark, name) as catalog_name:
                writer.saveAsTable(
                    catalog_name, "parquet", "overwrite", path=path, **layout.options
                )
        else:
            clustered_df = df.hint("rebalance", F.col(key)).sortWithinPartitions(
                *layout.order
            )
            clustered_df.write.mode("overwrite").options(**layout.options).parquet(path)

    @classmethod
    def write(
        cls,
        spark: SparkSession,
        tables: Tables,
        folder: str,
        database: str | None = None,
    ) -> Warehouse:
        """Write the tables as a new build and publish it to ``database``, or to the last published database if any."""
        trip_ids = [
            sample_for_skew(df.select("trip_id"))
            for name, df in tables.items()
            if TABLE_LAYOUTS[name].bucketed
        ]
        row_count, is_hot = (
            profile_keys(union_all(trip_ids), ["trip_id"]) if trip_ids else (0, None)
        )
        rows_per_bucket = PORTIONS_PER_BUCKET * TASK_ROWS.get(spark)
        target_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(row_count / rows_per_bucket),
        )
        num_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        previous = _find_latest_build(spark, folder)
        build = BuildManifest(
            previous.number + 1 if previous else 0,
            uuid4().hex[:12],
            list(tables),
            num_buckets,
            is_hot is not None,
        )

        warehouse = cls(spark, folder, build)
        write_tasks = []
        for name, df in tables.items():
            part_dfs = (
                [df]
                if build.parts(name) == [name]
                else [df.filter(~is_hot), df.filter(is_hot)]
            )
            write_tasks += [
                partial(warehouse._write, name, *part)
                for part in zip(build.parts(name), part_dfs)
            ]
        write_json(spark, _get_manifest_path(folder, build.slot), {})
        run_concurrently(spark, write_tasks)
        write_json(spark, _get_manifest_path(folder, build.slot), asdict(build))
        if database := database or read_json(
            spark, _get_publish_marker_path(folder)
        ).get("database"):
            warehouse.publish(database)
        return warehouse


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the warehouse tables and register each as a temporary view."""
    tables = Warehouse.open(spark, folder).tables
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def _get_manifest_path(folder: str, slot: str) -> str:
    return f"{folder}/warehouse/{slot}/manifest.json"


def _get_publish_marker_path(folder: str) -> str:
    return f"{folder}/warehouse/published.json"


def _find_latest_build(spark: SparkSession, folder: str) -> BuildManifest | None:
    manifests = (read_json(spark, _get_manifest_path(folder, slot)) for slot in SLOTS)
    return max(
        (BuildManifest(**manifest) for manifest in manifests if manifest), default=None
    )


def _is_bucketed(part: str) -> bool:
    return part in TABLE_LAYOUTS and TABLE_LAYOUTS[part].bucketed


@contextmanager
def _temp_catalog_table(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique name for an external table that is dropped on exit. Spark bucketing requires a catalog table."""
    catalog_name = f"{name}_{uuid4().hex}"
    try:
        yield catalog_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {catalog_name}")
