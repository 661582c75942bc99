"""Access to a folder of input tables and the derived tables common to many queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators.graph.network import Network
from timepoint.operators.headways import compute_peak_arrivals, join_trips_to_routes
from timepoint.operators.risk import aggregate_peak_headways, rank_routes_by_risk
from timepoint.operators.routing import PAIR_KEYS
from timepoint.operators.star import build_visit_facts
from timepoint.operators.stop_graph import hops, build_stop_nodes, build_weighted_edges
from timepoint.operators.stops import get_located_stops
from timepoint.sources.feeds import read_table
from timepoint.sources.schemas import Feed


@dataclass(frozen=True)
class Dataset:
    """``data["stops"]`` reads an input table. Derived tables are built lazily and reused within the query."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def tables(self, *names: str) -> Feed:
        return {name: self[name] for name in names}

    @cached_property
    def fact(self) -> DataFrame:
        return build_visit_facts(self["stop_times"])

    @cached_property
    def located(self) -> DataFrame:
        return get_located_stops(self["stops"])

    @cached_property
    def requests(self) -> DataFrame:
        """Deduplicated ETA requests with their origin and destination stop IDs."""
        return self["eta_requests"].select("request_id", *PAIR_KEYS).distinct()

    @cached_property
    def routed(self) -> DataFrame:
        return join_trips_to_routes(self["trips"], self["routes"])

    @cached_property
    def arrivals(self) -> DataFrame:
        return compute_peak_arrivals(self.fact, self.routed)

    @cached_property
    def risk(self) -> DataFrame:
        return rank_routes_by_risk(
            aggregate_peak_headways(self.fact, self["trips"], self["routes"])
        )

    @cached_property
    def hops(self) -> DataFrame:
        return hops(self.fact)

    @cached_property
    def edges(self) -> DataFrame:
        return build_weighted_edges(self.hops)

    @cached_property
    def network(self) -> Network:
        return Network.of(self.edges)

    @cached_property
    def nodes(self) -> DataFrame:
        return build_stop_nodes(self.network.nodes, self["stops"])
