"""The command line. Each command does one job, prints its report and exits."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, is_dataclass, replace
from datetime import date, datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panhouse.catalog import QUERIES
from panhouse.models.scoring import SCORERS
from panhouse.operators.curation import BATCH_SIZE
from panhouse.plans.audit import run_audited_cycle
from panhouse.plans.chain import STAGES, ChainOptions, run_chain
from panhouse.plans.curation import load_database_curated
from panhouse.plans.export import export_days
from panhouse.plans.ingest import ingest_into_database
from panhouse.plans.renumbering import renumber_vessels
from panhouse.plans.repair import repair_plant_tables
from panhouse.plans.shift_kpis import load_database_kpis
from panhouse.plans.upkeep import ROWS_PER_FILE, archive_raw, compact_curated
from panhouse.session import create_session
from panhouse.sources import files, layers
from panhouse.sources.database import Database
from panhouse.sources.dataset import read_table
from panhouse.sources.layers import Locations
from panhouse.sources.tables import Table
from panhouse.streaming import control_room, plant
from panhouse.streaming.arrivals import Cadence

Command = Callable[[SparkSession, Namespace], object]

# Each stream, and the locations that it takes in order. Views are stored under their own names.
_STREAMS = {
    "ingest": (plant.start_ingest, ("frames", "raw", "frame_quarantine")),
    "curate": (plant.start_curation, ("raw", "curated")),
    "shift_kpis": (plant.start_shift_kpis, ("curated", "shift_kpis")),
    "board": (control_room.start_board, ("raw", "board")),
    "moving_means": (control_room.start_moving_means, ("raw", "moving_means")),
    "alarms": (control_room.start_alarms, ("raw", "sensor_limits", "alarms")),
    "sessions": (control_room.start_sessions, ("raw", "sessions")),
    "lab_comparison": (
        control_room.start_lab_comparison,
        ("raw", "lab_samples", "lab_comparison"),
    ),
}


def _get_cli_overrides(args: Namespace, settings: type) -> dict[str, object]:
    """The fields of a dataclass for which the command line has a value."""
    values = {field.name: getattr(args, field.name, None) for field in fields(settings)}
    return {name: value for name, value in values.items() if value is not None}


def _resolve_locations(args: Namespace) -> Locations:
    return replace(Locations.under(args.root), **_get_cli_overrides(args, Locations))


def run(spark: SparkSession, args: Namespace) -> object:
    """Run all stages from frames to lake gold, or the named ones."""
    options = ChainOptions(**_get_cli_overrides(args, ChainOptions))
    return run_chain(spark, _resolve_locations(args), args.stages or STAGES, options)


def cycle(spark: SparkSession, args: Namespace) -> object:
    """Curate one batch, update the shift KPIs, and store an audit record."""
    at = _resolve_locations(args)
    return run_audited_cycle(
        spark, Table(spark, at.raw, layers.RAW).read(), at, args.batch_size
    )


def repair(spark: SparkSession, args: Namespace) -> object:
    """Curate raw rows that the bookmark passed over, and put their KPIs right."""
    at = _resolve_locations(args)
    return repair_plant_tables(spark, Table(spark, at.raw, layers.RAW).read(), at)


def compact(spark: SparkSession, args: Namespace) -> object:
    """Merge the small files of the curated table's closed days."""
    return compact_curated(spark, _resolve_locations(args).curated, args.rows_per_file)


def archive(spark: SparkSession, args: Namespace) -> object:
    """Move old raw readings that are safely curated to the archive."""
    return archive_raw(spark, _resolve_locations(args), args.before)


def renumber(spark: SparkSession, args: Namespace) -> object:
    """Undo line 2's doubled vessel offset in every layer from the curated table on."""
    return renumber_vessels(
        spark, _resolve_locations(args), ChainOptions(prefix=args.prefix)
    )


def stream(spark: SparkSession, args: Namespace) -> object:
    """Run a stream until it has caught up, or with --every until it is stopped."""
    at = _resolve_locations(args)
    cadence = Cadence(**_get_cli_overrides(args, Cadence))
    settings = {"numbering": args.numbering} if args.name in ("plant", "ingest") else {}
    if args.name == "shift_kpis":
        settings = {"history": args.history}
    if args.name == "plant":
        running = plant.start_plant_pipeline(spark, at, cadence, **settings)
    else:
        start, names = _STREAMS[args.name]
        paths = [
            getattr(args, name, None) or files.join(args.root, name) for name in names
        ]
        running = start(spark, *paths, cadence, **settings)
    running.awaitTermination()
    return {
        "micro_batches": sum(
            progress.numInputRows > 0 for progress in running.recentProgress
        )
    }


def database(spark: SparkSession, args: Namespace) -> object:
    """Ingest, curate, load KPIs and export with relational tables, as far as they are named."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    plant_db = Database(spark, args.url, properties, args.connections, args.assigns_ids)
    reports = {}
    if args.ingest:
        if not args.raw:
            raise SystemExit("--ingest needs --raw")
        frames, quarantine = args.ingest
        reports["ingest"] = ingest_into_database(
            plant_db, frames, args.raw, quarantine, args.numbering
        )
    if args.raw:
        reports["curate"] = load_database_curated(
            plant_db, args.raw, args.curated, args.batch_size
        )
    if args.shift_kpis:
        reports["shift_kpis"] = load_database_kpis(
            plant_db, args.curated, args.shift_kpis
        )
    if args.export:
        curated = plant_db.read_in_ranges(args.curated, "id_raw")
        reports["export"] = export_days(
            spark, curated, args.export, args.start, args.end
        )
    return reports


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a named query, or write all of them to a new Parquet folder."""
    kept = {"store": args.store} if args.store else {}
    if kept.keys() - signature(QUERIES[args.name]).parameters.keys():
        raise SystemExit(f"{args.name} has no model or side output to store")
    _write_or_show(QUERIES[args.name](spark, args.data_dir, **kept), args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply the model that a query has stored to a data folder's raw readings."""
    raw = read_table(spark, args.data_dir, "pan_raw")
    _write_or_show(SCORERS[args.name](raw, args.model), args.output)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _add_location_args(parser: ArgumentParser, *inputs: str) -> None:
    group = parser.add_argument_group(
        "locations", "each defaults to its name below the root"
    )
    group.add_argument("--root", required=True)
    for name in (*(field.name for field in fields(Locations)), *inputs):
        group.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")


def _optional_date(text: str) -> date | None:
    return date.fromisoformat(text) if text else None


def _add_date_range_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=_optional_date, help="first day to export or refresh"
    )
    parser.add_argument("--end", type=_optional_date, help="last day, included")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="panhouse", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    numbering = {
        "choices": ("plant", "local"),
        "default": "plant",
        "help": "of line 2's vessels",
    }
    prefix_help = "the folder in the export store that is written and landed"

    def add(command: Command) -> ArgumentParser:
        about = _get_docstring_summary(command)
        options = commands.add_parser(command.__name__, help=about, description=about)
        options.set_defaults(command=command)
        return options

    options = add(run)
    options.add_argument("stages", nargs="*", metavar="STAGE", help=", ".join(STAGES))
    options.add_argument("--numbering", **numbering)
    options.add_argument(
        "--batch-size", type=int, help="raw rows per write; default: all"
    )
    options.add_argument("--group-cap", type=int, help="shift groups per write")
    options.add_argument(
        "--processed-at", type=datetime.fromisoformat, help="default: now, UTC"
    )
    options.add_argument("--prefix", help=prefix_help)
    options.add_argument(
        "--strict", action="store_true", help="fail on files that cannot be used"
    )
    _add_date_range_args(options)
    _add_location_args(options)

    options = add(cycle)
    options.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    _add_location_args(options)

    _add_location_args(add(repair))

    options = add(compact)
    options.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    _add_location_args(options)

    options = add(archive)
    options.add_argument(
        "--before", type=datetime.fromisoformat, required=True, help="in UTC"
    )
    _add_location_args(options)

    options = add(renumber)
    options.add_argument("--prefix", help=prefix_help)
    _add_location_args(options)

    options = add(stream)
    options.add_argument("name", choices=("plant", *_STREAMS))
    options.add_argument("--every", help='a trigger interval, such as "1 minute"')
    options.add_argument("--max-files", type=int, help="per micro-batch")
    options.add_argument(
        "--state-partitions", type=int, help="fixed at the first start"
    )
    options.add_argument("--numbering", **numbering)
    options.add_argument(
        "--history", metavar="PATH", help="earlier curated rows, for shift_kpis"
    )
    _add_location_args(options, "sensor_limits", "lab_samples")

    options = add(database)
    options.add_argument("--url", required=True, help="a JDBC URL")
    options.add_argument(
        "--properties", type=Path, help="JSON file with user, password and so on"
    )
    options.add_argument("--connections", type=int, default=Database.connections)
    options.add_argument(
        "--assigns-ids", action="store_true", help="`id` is an identity column"
    )
    options.add_argument(
        "--ingest", nargs=2, metavar=("FRAMES", "QUARANTINE"), help="into --raw"
    )
    options.add_argument("--numbering", **numbering)
    options.add_argument("--curated", required=True, metavar="TABLE")
    options.add_argument("--raw", metavar="TABLE", help="curate this table's new rows")
    options.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    options.add_argument(
        "--shift-kpis", metavar="TABLE", help="bring this table up to date"
    )
    options.add_argument(
        "--export", metavar="PATH", help="write daily CSV files to this store"
    )
    _add_date_range_args(options)

    options = add(query)
    options.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    options.add_argument(
        "--data-dir", required=True, help="holds the tables as NAME.parquet"
    )
    options.add_argument("--output", metavar="PATH")
    options.add_argument(
        "--store", metavar="PATH", help="keep the model or side output here"
    )

    options = add(score)
    options.add_argument("name", choices=SCORERS)
    options.add_argument(
        "--model", required=True, metavar="PATH", help="the query's --store"
    )
    options.add_argument("--data-dir", required=True, help="holds pan_raw.parquet")
    options.add_argument("--output", metavar="PATH")
    return parser


def _as_json(value: object) -> object:
    return asdict(value) if is_dataclass(value) else str(value)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:28}{_get_docstring_summary(function)}"
                for name, function in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = create_session(f"panhouse {args.command.__name__}", args.local_cores)
    if (report := args.command(spark, args)) is not None:
        print(json.dumps(report, default=_as_json))
