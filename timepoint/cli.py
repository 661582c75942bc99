"""The command line: ``python -m timepoint COMMAND``, or ``spark-submit timepoint/__main__.py COMMAND``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs import dashboard
from timepoint.jobs.graph import answer_from_exports
from timepoint.jobs.ingest import FeedStore
from timepoint.jobs.refresh import STAGES, Refresh
from timepoint.jobs.warehouse import open_timetable
from timepoint.plans.catalog import QUERIES
from timepoint.plans.dataset import Dataset
from timepoint.settings import build_session
from timepoint.sources.warehouse import Warehouse
from timepoint.streaming.corrections import TimetableUpsert
from timepoint.streaming.edges import EdgeWeights
from timepoint.streaming.job import StreamJob
from timepoint.streaming.requests import EtaAnswers, RequestDemand
from timepoint.streaming.visits import FactLoad, QualityMonitor, RouteHeadways

STREAM_JOBS: dict[str, Callable[[Dataset, str], StreamJob]] = {
    "fact-load": lambda data, folder: FactLoad(data.spark, folder),
    "quality-monitor": lambda data, folder: QualityMonitor(
        data.spark, folder, data["trips"], data["stops"]
    ),
    "route-headways": lambda data, folder: RouteHeadways(
        data.spark, folder, data["trips"], data["routes"]
    ),
    "edge-weights": lambda data, folder: EdgeWeights(data.spark, folder),
    "timetable-upsert": lambda data, folder: TimetableUpsert(data.spark, folder),
    "eta-answers": lambda data, folder: EtaAnswers(
        data.spark, folder, data.network, data.nodes
    ),
    "request-demand": lambda data, folder: RequestDemand(data.spark, folder),
}

FOLDER_HELP = {
    "tables": "the folder of the input tables: Parquet, or a feed's CSV files",
    "inbox": "the folder in which Parquet files arrive",
    "output": "the folder of the job's results",
}


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit a feed, build the warehouse, score the routes and export the graph, resuming an earlier run."""
    refresh = Refresh(spark, args.tables, args.output, args.strict)
    refresh.run(args.stage or STAGES, args.redo)
    return refresh.row_counts()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the new deliveries in the table feed_files, and show the rejected ones."""
    store = FeedStore(spark, args.output)
    store.load(Dataset(spark, args.tables)["feed_files"])
    return store.read("rejected_feeds")


def _eta(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the fastest path between two named stops, from a refresh's exports."""
    request = spark.createDataFrame(
        [(args.origin, args.destination)], "origin_name string, dest_name string"
    )
    return answer_from_exports(request, args.output)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one of the dashboard's panels, from a refresh's exports."""
    if args.panel == "map":
        return dashboard.read_stop_coordinates(spark, args.output)
    return (dashboard.risk_table if args.panel == "risk" else dashboard.figures)(
        spark, args.output, args.top
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on a refresh's five warehouse tables and the view timetable that joins them."""
    open_timetable(spark, args.output)
    return spark.sql(args.statement)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Name a refresh's five warehouse tables in a database of the catalog, now and after every rebuild."""
    Warehouse.open(spark, args.output).publish(args.database)
    return spark.sql(f"SHOW TABLES IN {args.database}")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query."""
    query = QUERIES[args.name]
    if args.output is None:
        return query(spark, args.tables)
    if "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} takes no --output; use --save to keep its result."
        )
    return query(spark, args.tables, args.output)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a streaming job up to date with its inbox, or keep following it."""
    job = STREAM_JOBS[args.job](Dataset(spark, args.tables), args.output)
    if args.follow:
        job.start(args.inbox, processingTime=args.follow).awaitTermination()
    else:
        job.catch_up(args.inbox)
    return job.result()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="timepoint", description="Timetable analytics for GTFS feeds on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[SparkSession, Namespace], DataFrame], *folders: str
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        options = commands.add_parser(
            name,
            help=purpose,
            description=purpose,
            formatter_class=RawTextHelpFormatter,
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(folder, help=FOLDER_HELP[folder])
        options.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to a new folder",
        )
        options.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        return options

    refresh = command(_refresh, "tables", "output")
    refresh.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    refresh.add_argument(
        "--redo",
        action="store_true",
        help="run finished stages again, though the feed is unchanged",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="abort the build on a null or unreadable time",
    )

    command(_ingest, "tables", "output")

    eta = command(_eta, "output")
    eta.add_argument("origin", help="the exact name of the first stop")
    eta.add_argument("destination", help="the exact name of the last stop")

    panels = command(_dashboard, "output")
    panels.add_argument(
        "--panel", choices=["figures", "risk", "map"], default="figures"
    )
    panels.add_argument(
        "--top",
        type=int,
        default=dashboard.DEFAULT_TOP_ROUTES,
        help="how many routes to list, 5 to 50",
    )

    command(_sql, "output").add_argument("statement")

    command(_publish, "output").add_argument("database")

    query = command(_query, "tables")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output",
        help="where a query that stores tables, exports or a model keeps them",
    )
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:<31} {plan.__doc__}" for name, plan in QUERIES.items()
    )

    stream = command(_stream, "tables", "inbox", "output")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running, with a batch every '30 seconds' or so",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
