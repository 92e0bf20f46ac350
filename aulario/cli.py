"""Command-line interface to build an edition, query it, or run a job on a data folder."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aulario.editions import EDITIONS
from aulario.enrolment.anomalies import DEFAULT_RULE, JumpRule
from aulario.maintenance.compaction import compact_table, repartition_table
from aulario.maintenance.upkeep import run_maintenance
from aulario.plans import builds, file_loads, imports
from aulario.reports.italian_names import register_italian_views
from aulario.reports.live import publish_live
from aulario.reports.publication import describe_publication, publish
from aulario.reports.views import serve_warehouse
from aulario.schemas import PRIVATE, PUBLIC
from aulario.session import get_session
from aulario.sources.archives import read_payloads, decompress_archives
from aulario.sources.deliveries import CsvOptions, DeliveryError
from aulario.sources.exports import CSV_EXPORT_OPTIONS
from aulario.sources.office_files import METADATA_COLUMN_BY_DATASET
from aulario.sources.partitioning import (
    EDITION_PARTITIONING,
    get_school_partitioning,
    get_subject_partitioning,
)
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import TableExistsError, Warehouse

QUERY_PACKAGES = (
    "plans",
    "reports",
    "enrolment",
    "registry",
    "maintenance",
    "books",
    "streaming",
    "models",
)

_EDITIONS = {edition.year: edition for edition in EDITIONS}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a data folder, keyed by name."""
    modules = (
        importlib.import_module(f"aulario.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        DeliveryError,
        TableExistsError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        sys.exit(f"aulario: {error}")


def _build(arguments: argparse.Namespace) -> None:
    """Build an edition's warehouse from a folder of CSV files, and show the load report."""
    rule = JumpRule(arguments.threshold, tuple(arguments.cohort_years))
    options = builds.BuildOptions(
        load_enrolment=arguments.enrolment,
        drop_masked=arguments.drop_masked,
        prune_subjects=arguments.prune_subjects,
        anomaly_rule=rule if arguments.flag_anomalies else None,
        resume=arguments.resume,
        csv=CsvOptions(arguments.encoding, not arguments.single_line),
        expected_files=arguments.expect,
        buckets=arguments.buckets,
    )
    warehouse = builds.build_edition(
        get_session(),
        _EDITIONS[arguments.edition],
        arguments.input,
        arguments.warehouse,
        options,
    )
    _output_result(
        builds.load_report(warehouse).orderBy("dataset", "source_file"), arguments
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Query the tables of a warehouse and, if it is a built edition, its reports."""
    warehouse = Warehouse(get_session(), arguments.warehouse)
    if not warehouse.tables:
        raise FileNotFoundError(f"there are no tables in {warehouse.folder}")
    if "edition" in warehouse.properties:
        serve_warehouse(warehouse, warehouse.properties["edition"])
        register_italian_views(warehouse.spark)
    else:
        warehouse.register()
    _output_result(warehouse.spark.sql(arguments.statement), arguments)


def _load(arguments: argparse.Namespace) -> None:
    """Load a folder of small plain or gzipped files, and show the rejected files."""
    metadata_col = METADATA_COLUMN_BY_DATASET[arguments.dataset]
    if getattr(arguments, metadata_col) is None:
        sys.exit(
            f"aulario: {arguments.dataset} files need --{metadata_col.replace('_', '-')}"
        )
    warehouse = Warehouse(get_session(), arguments.warehouse)
    files = decompress_archives(read_payloads(warehouse.spark, arguments.input))
    files_with_metadata = files.withColumn(
        metadata_col, lit(getattr(arguments, metadata_col))
    )
    file_loads.load_files(warehouse, files_with_metadata, arguments.dataset)
    _output_result(warehouse.read(file_loads.REJECTED_FILES), arguments)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a table's small files, and list the files that are no longer used."""
    warehouse = Warehouse(get_session(), arguments.warehouse)
    if arguments.table not in warehouse.tables:
        raise FileNotFoundError(
            f"there is no table {arguments.table} in {warehouse.folder}"
        )
    if arguments.by is None:
        unused_files = compact_table(warehouse, arguments.table)
    else:
        by_school = get_school_partitioning(warehouse.spark)
        by_subject = get_subject_partitioning(EDITIONS)
        partitionings = {
            "edition": EDITION_PARTITIONING,
            "school": by_school,
            "subject": by_subject,
        }
        unused_files = repartition_table(
            warehouse, arguments.table, partitionings[arguments.by]
        )
    for path in unused_files:
        print(path)


def _upkeep(arguments: argparse.Namespace) -> None:
    """Merge, correct and prune stored adoptions, and list the files that are no longer used."""
    data_folder = DataFolder(get_session(), arguments.data)
    reissues = data_folder.raw("adoption_reissues")
    listed_books = data_folder.listed_books()
    _output_result(
        run_maintenance(data_folder.spark, arguments.warehouse, reissues, listed_books),
        arguments,
    )
    _unused(arguments)


def _unused(arguments: argparse.Namespace) -> None:
    """List the warehouse files that no table references, one per line, for manual cleanup."""
    for path in Warehouse(get_session(), arguments.warehouse).free_space():
        print(path)


def _publish(arguments: argparse.Namespace) -> None:
    """Export a built edition's tables and reports to a folder readable without this library."""
    warehouse = Warehouse(get_session(), arguments.warehouse)
    if "edition" not in warehouse.properties:
        raise FileNotFoundError(f"there is no built edition in {warehouse.folder}")
    tables = {name: warehouse.read(name) for name in warehouse.tables}
    year = warehouse.properties["edition"]
    if arguments.live:
        print(publish_live(warehouse.spark, tables, year, arguments.folder))
    else:
        publish(warehouse.spark, tables, year, arguments.folder)
        _output_result(
            describe_publication(warehouse.spark, arguments.folder), arguments
        )


def _import(arguments: argparse.Namespace) -> None:
    """Import an edition's CSV files into a data folder, and show the row count per file."""
    data_folder = DataFolder(get_session(), arguments.data)
    options = CsvOptions(arguments.encoding, not arguments.single_line)
    edition = _EDITIONS[arguments.edition]
    imports.import_deliveries(
        data_folder.spark, edition, arguments.input, data_folder.path, options
    )
    _output_result(
        imports.rows_per_source(data_folder).orderBy("dataset", "source_file"),
        arguments,
    )


def _queries(_arguments: argparse.Namespace) -> None:
    """List the jobs that run on a data folder."""
    for name, function in available_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job on a data folder."""
    query = available_queries()[arguments.query]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    if arguments.output and not writes_tables:
        sys.exit(
            f"aulario: {arguments.query} stores no tables; use --save to keep its result"
        )
    output_kwargs = {"output_dir": arguments.output} if writes_tables else {}
    _output_result(query(get_session(), arguments.data, **output_kwargs), arguments)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save is None:
        result.show(arguments.rows, truncate=False)
    elif arguments.format == "csv":
        result.write.options(**CSV_EXPORT_OPTIONS).csv(arguments.save)
    else:
        result.write.parquet(arguments.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aulario", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    output_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("edition", type=int, choices=_EDITIONS)
    input_parser.add_argument("input", help="the folder of delivered files")
    input_parser.add_argument("--encoding", default=CsvOptions().encoding)
    input_parser.add_argument(
        "--single-line", action="store_true", help="refuse quoted line breaks"
    )

    build_parser = add_command(_build, input_parser, output_parser)
    build_parser.add_argument("warehouse", help="the folder to build in")
    build_parser.add_argument(
        "--enrolment", action="store_true", help="load the head counts"
    )
    build_parser.add_argument(
        "--drop-masked", action="store_true", help="leave masked head counts out"
    )
    build_parser.add_argument(
        "--prune-subjects", action="store_true", help="drop the ordinary subjects"
    )
    build_parser.add_argument(
        "--flag-anomalies", action="store_true", help="run the anomaly check"
    )
    build_parser.add_argument("--threshold", type=float, default=DEFAULT_RULE.threshold)
    build_parser.add_argument(
        "--cohort-years", type=int, nargs="+", default=DEFAULT_RULE.cohort_years
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="add new files to an existing build"
    )
    build_parser.add_argument(
        "--expect", nargs="+", metavar="FILE", help="stop if one is absent"
    )
    build_parser.add_argument("--buckets", type=int, help="bucket the tables by school")

    sql_parser = add_command(_sql, output_parser)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")

    load_parser = add_command(_load, output_parser)
    load_parser.add_argument("dataset", choices=METADATA_COLUMN_BY_DATASET)
    load_parser.add_argument("input", help="the folder of files")
    load_parser.add_argument("warehouse")
    load_parser.add_argument("--edition", type=int, help="of adoption files")
    load_parser.add_argument(
        "--kind", choices=[PUBLIC, PRIVATE], help="of registry files"
    )
    load_parser.add_argument("--school-year", type=int, help="of enrolment files")

    compact_parser = add_command(_compact)
    compact_parser.add_argument("warehouse")
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--by", choices=["edition", "school", "subject"], help="partition it anew"
    )

    maintenance_parser = add_command(_upkeep, output_parser)
    maintenance_parser.add_argument("warehouse")
    maintenance_parser.add_argument(
        "data", help="the data folder with the reissues and the listed books"
    )

    add_command(_unused).add_argument("warehouse")

    publish_parser = add_command(_publish, output_parser)
    publish_parser.add_argument("warehouse")
    publish_parser.add_argument("folder", help="where the edition is published")
    publish_parser.add_argument(
        "--live", action="store_true", help="store the reports as SQL views"
    )

    add_command(_import, input_parser, output_parser).add_argument(
        "data", help="the data folder to add to"
    )
    add_command(_queries)

    run_parser = add_command(_run, output_parser)
    run_parser.add_argument("query", choices=available_queries(), metavar="query")
    run_parser.add_argument("data", help="the data folder")
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="where a job keeps the tables it stores"
    )
    return parser
