"""Build an edition's typed tables and report views from a directory of source CSV files."""

import warnings
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from aulario.editions import LISTED_ISBNS, Edition
from aulario.enrolment.anomalies import JumpRule, store_flags
from aulario.maintenance.cleaning import correct_values, prune_subjects
from aulario.operators.spreading import run_concurrently
from aulario.plans.ledger import (
    FILE_COLUMNS,
    LEDGER_COLUMNS,
    LoadMetrics,
    head_count_bits,
)
from aulario.plans.regions import warn_of_missing_regions
from aulario.reports.adoptions import mark_listed
from aulario.reports.views import serve_warehouse
from aulario.schemas import (
    ADOPTIONS_SCHEMA,
    ENROLMENT_SCHEMA,
    IRC_MASKED_FLAG,
    RAW_TABLE_SCHEMAS,
    SCHOOLS_SCHEMA,
)
from aulario.sources import typed
from aulario.sources.deliveries import (
    CsvOptions,
    Delivery,
    find_deliveries,
    malformed_files_reported,
    read_deliveries,
    require_files,
    union_sources,
)
from aulario.sources.partitioning import Partitioning, get_subject_partitioning
from aulario.sources.tables import create_literal_df
from aulario.sources.warehouse import Change, Warehouse

LOADED_FILES = "loaded_files"
UNREADABLE_ENROLMENT = "unreadable_enrolment"

# The column that ``table_contents`` groups each table by.
_LABELS = {"schools": "kind", "adoptions": "subject", "enrolment": "quality_flag"}


@dataclass(frozen=True)
class BuildOptions:
    """Optional build steps, all disabled by default.

    Attributes:
        load_enrolment: Load the head counts. Rows whose total cannot be parsed are quarantined
            unchanged in ``unreadable_enrolment``.
        drop_masked: Drop head counts with a masked value.
        prune_subjects: Store only the adoptions for the edition's retained subjects. The rest are
            filtered out during ingestion, so they never take up storage.
        anomaly_rule: The rule for flagging schools with anomalous head count changes.
        resume: Load incrementally into an existing build, skipping files already loaded.
        csv: The CSV reader options.
        expected_files: The edition's file names, without ``.gz``. Nothing is written if any is
            missing. Unexpected files are skipped with a warning. If unset, a warning lists the
            regions that have no adoption file.
        buckets: Bucket the tables by school into this many buckets, so that reports join them
            without a shuffle. This adds a shuffle to the build, and one task reads each bucket.
    """

    load_enrolment: bool = False
    drop_masked: bool = False
    prune_subjects: bool = False
    anomaly_rule: JumpRule | None = None
    resume: bool = False
    csv: CsvOptions = CsvOptions()
    expected_files: Collection[str] | None = None
    buckets: int | None = None


def build_edition(
    spark: SparkSession,
    edition: Edition,
    input_dir: str,
    output_dir: str,
    options: BuildOptions = BuildOptions(),
    listed_books: DataFrame | None = None,
) -> Warehouse:
    """Load an edition's files into a dedicated warehouse and register its views.

    The tables, their rows and the per-file load metrics in ``loaded_files`` are committed in one
    transaction, so a build that fails on a malformed file leaves no partial data and can safely
    be rerun.

    Args:
        spark: The Spark session.
        edition: The year, with its corrections and retained subjects.
        input_dir: The source directory, laid out as described in ``aulario.sources.deliveries``.
        output_dir: The warehouse directory.
        options: The optional build steps.
        listed_books: The ``isbn`` values that the reports track. Defaults to ``LISTED_ISBNS``.

    Raises:
        TableExistsError: The edition is already built and ``options.resume`` is disabled.
        MissingFilesError: An expected file is missing.
        MalformedFileError: A file cannot be decoded or has the wrong number of columns.
    """
    warehouse = Warehouse(spark, output_dir)
    if listed_books is None:
        listed_books = create_literal_df(spark, zip(LISTED_ISBNS), "isbn string")

    with malformed_files_reported(), warehouse.change() as txn:
        create_tables(txn, edition, options)
        deliveries = _get_pending_deliveries(
            warehouse, edition, options, find_deliveries(spark, input_dir)
        )
        raw_dfs = {
            dataset: df.withColumn("edition", lit(edition.year))
            for dataset, df in read_deliveries(spark, deliveries, options.csv).items()
        }
        table_dfs = _build_table_rows(raw_dfs, edition, options)
        if "listed_books" not in warehouse.tables:
            table_dfs["listed_books"] = listed_books
        existing_adoptions = txn.read("adoptions")
        _store(spark, txn, table_dfs, deliveries)

    if options.anomaly_rule is not None and "enrolment" in warehouse.tables:
        store_flags(warehouse, warehouse.read("schools"), options.anomaly_rule)
        warehouse.free_space()

    adoptions = warehouse.read("adoptions")
    if options.prune_subjects and "adoptions" in raw_dfs:
        # A file still counts towards its region even if pruning removes all its rows.
        adoptions = existing_adoptions.drop("grade").unionByName(
            raw_dfs["adoptions"].drop("grade")
        )
    steps = [partial(serve_warehouse, warehouse, edition.year)]
    if options.expected_files is None:
        steps.append(
            partial(warn_of_missing_regions, warehouse.read("schools"), adoptions)
        )
    run_concurrently(spark, lambda step: step(), steps)
    return warehouse


def create_tables(
    txn: Change, edition: Edition, options: BuildOptions = BuildOptions()
) -> None:
    """Create an edition's empty typed tables. They may already exist only when resuming."""
    schemas = {
        "schools": SCHOOLS_SCHEMA,
        "adoptions": ADOPTIONS_SCHEMA,
        "listed_books": RAW_TABLE_SCHEMAS["listed_books"],
        LOADED_FILES: StructType.fromDDL(LEDGER_COLUMNS),
    }
    if edition.has_enrolment or options.load_enrolment:
        schemas |= {
            "enrolment": ENROLMENT_SCHEMA,
            UNREADABLE_ENROLMENT: RAW_TABLE_SCHEMAS["enrolment"],
        }
    for table, schema in schemas.items():
        partitioning = (
            get_subject_partitioning([edition])
            if table == "adoptions"
            else Partitioning()
        )
        if options.buckets and "school_code" in schema.names:
            partitioning = replace(
                partitioning, bucket_by="school_code", buckets=options.buckets
            )
        txn.create(table, schema, partitioning, exist_ok=options.resume)
    stored_year = txn.properties.setdefault("edition", edition.year)
    if stored_year != edition.year:
        raise ValueError(
            f"the output folder holds edition {stored_year}, not {edition.year}"
        )


def load_report(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows, distinct schools and listed-book rows for each loaded file.

    Files that contributed no rows have zero counts.
    """
    datasets = {
        "registry": warehouse.read("schools").withColumn("listed", lit(False)),
        "adoptions": mark_listed(
            warehouse.read("adoptions"), warehouse.read("listed_books")
        ),
    }
    if "enrolment" in warehouse.tables:
        datasets["enrolment"] = warehouse.read("enrolment").withColumn(
            "listed", lit(False)
        )
    file_key = ["dataset", "source_file"]
    counts = (
        union_sources(
            df.select(
                lit(dataset).alias("dataset"), "source_file", "school_code", "listed"
            )
            for dataset, df in datasets.items()
        )
        .groupBy(*file_key)
        .agg(
            count("*").alias("rows_loaded"),
            count_distinct(nullif("school_code", lit(""))).alias("schools"),
            count_if("listed").alias("listed_rows"),
        )
    )
    files = warehouse.read(LOADED_FILES).select(*file_key).distinct()
    return files.join(counts, file_key, "left").fillna(0)


def table_contents(warehouse: Warehouse) -> DataFrame:
    """Return row counts for schools by kind, adoptions by subject and enrolment by quality flag."""
    labelled = (
        warehouse.read(table).select(
            lit(table).alias("table_name"), col(label).alias("label")
        )
        for table, label in _LABELS.items()
        if table in warehouse.tables
    )
    by_label = union_sources(labelled).groupBy("table_name", "label")
    return by_label.agg(count("*").alias("row_count"))


def _store(
    spark: SparkSession,
    txn: Change,
    table_dfs: dict[str, DataFrame],
    deliveries: Sequence[Delivery],
) -> None:
    """Append rows to their tables and record per-file load metrics collected during the write."""
    metrics = LoadMetrics(deliveries)
    all_rows = [lit(True)]
    metric_specs = {
        "schools": ("registry", {"rows_loaded": all_rows}),
        "adoptions": ("adoptions", {"rows_loaded": all_rows}),
        UNREADABLE_ENROLMENT: ("enrolment", {"rows_rejected": all_rows}),
    }
    if "enrolment" in table_dfs:
        metric_specs["enrolment"] = (
            "enrolment",
            {"rows_loaded": all_rows, **_audit_measures()},
        )

    def append_to_table(table: str) -> None:
        df = table_dfs[table]
        partitioning = txn.partitioning(table)
        if partitioning.bucket_by:
            df = partitioning.gather(df)
        if table in metric_specs:
            dataset, measures = metric_specs[table]
            df = metrics.watch(df, dataset, **measures)
        txn.append(table, df)

    run_concurrently(spark, append_to_table, table_dfs)
    if deliveries:
        txn.append(LOADED_FILES, metrics.ledger(spark))


def _audit_measures() -> dict[str, list[Column]]:
    """Return the ``enrolment_audit`` head count statistics as measures for ``LoadMetrics``."""
    students = col("students")
    flag = col("quality_flag")
    return {
        "masked_rows": [flag.isNotNull()],
        "students": head_count_bits(students),
        "students_irc_masked": head_count_bits(when(flag == IRC_MASKED_FLAG, students)),
    }


def _get_pending_deliveries(
    warehouse: Warehouse,
    edition: Edition,
    options: BuildOptions,
    deliveries: Sequence[Delivery],
) -> list[Delivery]:
    """Return the deliveries that belong to this build and have not been loaded yet."""
    if options.expected_files is not None:
        file_names = [delivery.source_file for delivery in deliveries]
        if unexpected := require_files(options.expected_files, file_names):
            warnings.warn(
                f"not expected and not loaded: {', '.join(unexpected)}", stacklevel=3
            )
        expected = set(options.expected_files)
        deliveries = [
            delivery for delivery in deliveries if delivery.source_file in expected
        ]
    eligible = [
        delivery
        for delivery in deliveries
        if delivery.kind in (None, *edition.school_kinds)
        and (options.load_enrolment or delivery.dataset != "enrolment")
    ]
    if LOADED_FILES not in warehouse.tables:
        return eligible
    eligible_df = create_literal_df(
        warehouse.spark, (file.identity for file in eligible), FILE_COLUMNS
    )
    loaded_df = warehouse.read(LOADED_FILES).select(eligible_df.columns)
    pending_ids = {tuple(row) for row in eligible_df.subtract(loaded_df).collect()}
    return [delivery for delivery in eligible if delivery.identity in pending_ids]


def _build_table_rows(
    raw_dfs: dict[str, DataFrame], edition: Edition, options: BuildOptions
) -> dict[str, DataFrame]:
    """Cast and clean the raw datasets, returning the rows to append to each table."""
    table_dfs = {}
    if "registry" in raw_dfs:
        table_dfs["schools"] = typed.cast_numeric_fields(
            raw_dfs["registry"], "registry"
        )
    if "adoptions" in raw_dfs:
        adoptions = typed.cast_adoptions(raw_dfs["adoptions"])
        if options.prune_subjects:
            adoptions = prune_subjects(adoptions, [edition])
        table_dfs["adoptions"] = correct_values(
            adoptions, "isbn", edition.isbn_corrections
        )
    if "enrolment" in raw_dfs:
        enrolment = typed.clean_enrolment(raw_dfs["enrolment"])
        table_dfs["enrolment"] = (
            typed.drop_masked(enrolment) if options.drop_masked else enrolment
        )
        is_unparseable = typed.parse_head_count(col("students")).isNull()
        table_dfs[UNREADABLE_ENROLMENT] = raw_dfs["enrolment"].filter(is_unparseable)
    return table_dfs
