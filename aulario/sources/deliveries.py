"""Discover and read an edition's CSV files from an input directory.

An input directory is laid out as

    registry/public/   registry/private/   adoptions/   enrolment/school_year=<year>/

or contains the registry and adoption files at the top level, under the ministry's file names.

A delivery is a plain or gzipped file, or a ``source_file=<name>`` directory of such files with the
same header. Spark's CSV scan is used where a first pass shows that it parses the data correctly.
The rest is parsed with the regexes in ``aulario.functions.csv_text``, so the result depends only on
the file content. A large plain file is split across tasks. Gzip is not splittable, so a very large
compressed delivery should be supplied as multiple part files.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from itertools import chain, islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    explode,
    format_string,
    get,
    is_valid_utf8,
    left,
    lit,
    posexplode,
    regexp_replace,
    replace,
    transform,
    url_decode,
    when,
)

from aulario.functions.csv_text import (
    has_unclosed_quote,
    first_record,
    split_fields,
    split_records,
)
from aulario.operators.joins import lookup_join
from aulario.operators.spreading import run_concurrently
from aulario.schemas import NO_PARENT, OPTIONAL_REGISTRY_HEADERS, PRIVATE, PUBLIC
from aulario.sources.csv_scan import has_well_formed_records, scan_records
from aulario.sources.filesystem import FileEntry, FileSystem, exact_pattern
from aulario.sources.large_csv import prescan_files
from aulario.sources.layouts import (
    DATASET_FIELDS,
    MISSING_FIELD_POSITION,
    get_field_positions,
    get_header_error,
    get_column_name_error,
)

REGISTRY_FOLDERS = {PUBLIC: "registry/public", PRIVATE: "registry/private"}

# File name patterns for the ministry's published files and for registry supplements.
PUBLISHED_FILE_PATTERNS = {
    "SCUANA*STAT*.csv": ("registry", PUBLIC),
    "INTEGRAZIONE*.csv": ("registry", PUBLIC),
    "SCUANA*PAR*.csv": ("registry", PRIVATE),
    "ALT*.csv": ("adoptions", None),
}

ENCODINGS = ("UTF-8", "ISO-8859-1")

# Assumed compression ratio, used to estimate the uncompressed size of gzipped files.
GZIP_RATIO = 16

# Up to this many files, a directory listing detects large files faster than a Spark job.
MAX_FILES_FOR_SIZE_CHECK = 1000

_SOURCE_FILE_PARTITION_PREFIX = "source_file="
_YEAR_PARTITION_PREFIX = "school_year="
_CSV_NAME_PATTERN = re.compile(r"\.csv(\.\w+)?\Z", re.IGNORECASE)

# Format of the error message that a task raises for a malformed file.
_MALFORMED_FILE_PREFIX = "malformed file "
_TASK_ERROR_PATTERN = re.compile(rf"{_MALFORMED_FILE_PREFIX}.*?(?= SQLSTATE|\n|$)")


class DeliveryError(Exception):
    """Raised when an input directory cannot be loaded."""


class MalformedFileError(DeliveryError):
    """Raised when a file cannot be decoded or does not match its dataset's schema."""


class MissingFilesError(DeliveryError):
    """Raised when expected files have not been delivered."""

    def __init__(self, missing_files: Iterable[str]):
        self.absent = sorted(missing_files)
        super().__init__(f"expected files are absent: {', '.join(self.absent)}")


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading delivered CSV files.

    Attributes:
        encoding: One of ``ENCODINGS``. Invalid byte sequences fail the load.
        multiline: Whether quoted fields may contain line breaks, which are preserved.
        large_file_bytes: Files smaller than both this and a Spark partition are read whole by one
            task. Larger files are read line by line in two passes. The result is the same.
    """

    encoding: str = "UTF-8"
    multiline: bool = True
    large_file_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.encoding.upper() not in ENCODINGS:
            raise DeliveryError(f"the encoding must be one of {', '.join(ENCODINGS)}")


@dataclass(frozen=True)
class Delivery:
    """A delivered file and the metadata inferred from its path."""

    dataset: str
    folder: str
    entry: FileEntry
    kind: str | None = None
    school_year: int | None = None

    @property
    def path(self) -> str:
        """The path of the file, or of the directory containing its part files."""
        return f"{self.folder}/{self.entry.name}"

    @property
    def source_file(self) -> str:
        """The source file name stored with each row, without the compression suffix."""
        if self.entry.is_folder:
            return unquote(self.entry.name.removeprefix(_SOURCE_FILE_PARTITION_PREFIX))
        return self.entry.name.removesuffix(".gz")

    @property
    def identity(self) -> tuple[str, str, str | None, int | None]:
        """The key that identifies a delivery regardless of its format or location."""
        return self.dataset, self.source_file, self.kind, self.school_year


@dataclass(frozen=True)
class _FileGroup:
    """Either the small or the large files of deliveries sharing a kind, format and directory.

    ``records`` are regex-parsed only when the CSV scan cannot be used; ``set_aside`` always are.
    """

    deliveries: Sequence[Delivery]
    of_this_size: Column
    headers: DataFrame
    records: DataFrame
    set_aside: DataFrame | None = None


def find_deliveries(spark: SparkSession, input_dir: str) -> list[Delivery]:
    """List all deliveries in an input directory."""
    input_dir = str(input_dir).rstrip("/")
    fs = FileSystem(spark, input_dir)
    if not fs.exists(input_dir):
        raise FileNotFoundError(f"there is no input folder {input_dir}")

    locations = [
        ("registry", folder, kind, None) for kind, folder in REGISTRY_FOLDERS.items()
    ]
    locations.append(("adoptions", "adoptions", None, None))
    for name, _ in fs.entries(f"{input_dir}/enrolment"):
        year = name.removeprefix(_YEAR_PARTITION_PREFIX)
        if not year.lstrip("-").isdecimal():
            raise DeliveryError(
                f"enrolment/{name} is not a folder named {_YEAR_PARTITION_PREFIX}<year>"
            )
        locations.append(("enrolment", f"enrolment/{name}", None, int(year)))

    deliveries = [
        Delivery(dataset, f"{input_dir}/{folder}", entry, kind, year)
        for dataset, folder, kind, year in locations
        for entry in fs.entries(f"{input_dir}/{folder}")
    ]
    for entry in fs.entries(input_dir):
        name = entry.name.removesuffix(".gz").lower()
        matches = [
            target
            for pattern, target in PUBLISHED_FILE_PATTERNS.items()
            if fnmatchcase(name, pattern.lower())
        ]
        if len(matches) == 1:
            deliveries.append(Delivery(matches[0][0], input_dir, entry, matches[0][1]))
        elif _CSV_NAME_PATTERN.search(name):
            raise DeliveryError(
                f"the name of {input_dir}/{entry.name} does not tell what it holds"
            )
    delivery_counts = Counter(delivery.identity for delivery in deliveries)
    for delivery in deliveries:
        if delivery.entry.is_folder and not delivery.entry.name.startswith(
            _SOURCE_FILE_PARTITION_PREFIX
        ):
            raise DeliveryError(
                f"{delivery.path} is a folder but not named {_SOURCE_FILE_PARTITION_PREFIX}<name>"
            )
        if delivery_counts[delivery.identity] > 1:
            raise DeliveryError(
                f"{delivery.path} is there twice, such as both plain and gzipped"
            )
    return deliveries


def require_files(expected: Collection[str], delivered: Collection[str]) -> list[str]:
    """Raise ``MissingFilesError`` if any expected file is missing; return the unexpected names."""
    if missing_files := set(expected).difference(delivered):
        raise MissingFilesError(missing_files)
    return sorted(set(delivered).difference(expected))


def read_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    options: CsvOptions = CsvOptions(),
) -> dict[str, DataFrame]:
    """Read one DataFrame per dataset, with fields as strings and a ``source_file`` column.

    Headers and encoding are validated eagerly on the executors, raising ``MalformedFileError`` on
    failure. A record with more fields than its header, or with an unclosed quote, fails the job
    that reads it. Empty fields are read as empty strings, and fields missing from a short record
    as null.
    """
    grouped_deliveries = defaultdict(list)
    for delivery in deliveries:
        grouped_deliveries[
            delivery.dataset, delivery.folder, delivery.kind, delivery.entry.is_folder
        ].append(delivery)

    with malformed_files_reported():
        size_groups = run_concurrently(
            spark,
            lambda batch: [*_group_files_by_size(spark, batch, options)],
            grouped_deliveries.values(),
        )
        groups = list(chain.from_iterable(size_groups))
        layouts = _validate_layouts(groups) if groups else {}

    def read_group(group: _FileGroup) -> list[DataFrame]:
        return list(_read_file_group(spark, group, layouts, options))

    dfs_by_dataset = defaultdict(list)
    for group, dfs in zip(groups, run_concurrently(spark, read_group, groups)):
        dfs_by_dataset[group.deliveries[0].dataset] += dfs
    return {dataset: union_sources(dfs) for dataset, dfs in dfs_by_dataset.items()}


@contextmanager
def malformed_files_reported() -> Iterator[None]:
    """Re-raise task failures caused by malformed files as ``MalformedFileError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = _TASK_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise MalformedFileError(error_match.group()) from error


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _group_files_by_size(
    spark: SparkSession, deliveries: Sequence[Delivery], options: CsvOptions
) -> Iterator[_FileGroup]:
    """Yield a group for the small files, then one for the large files if there are any."""
    first_delivery = deliveries[0]
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    size_threshold = min(options.large_file_bytes, max_partition_bytes)
    compression_ratio = when(
        col("_metadata.file_name").endswith(".gz"), GZIP_RATIO
    ).otherwise(1)
    is_large = col("_metadata.file_size") * compression_ratio >= size_threshold

    def read_text(file_filter: Column, **text_options: bool | str) -> DataFrame:
        reader = spark.read.schema(
            "value string" + ", source_file string" * first_delivery.entry.is_folder
        )
        patterns = [exact_pattern(delivery.path) for delivery in deliveries]
        raw_df = (
            reader.option("basePath", first_delivery.folder)
            .text(patterns, **text_options)
            .filter(file_filter)
        )
        with_metadata_df = raw_df.select(
            "value",
            _get_source_file_column(first_delivery),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
        )
        return _decode_text(with_metadata_df, options.encoding)

    contents_df = read_text(~is_large, wholetext=True)
    text = col("text")
    small_files_df = _with_layout(
        contents_df.withColumn("header", first_record(text)), first_delivery
    )
    flagged_df = small_files_df.withColumn(
        "scannable", has_well_formed_records(text, col("width"))
    )
    exploded_records = posexplode(split_records(text)).alias("number", "record")
    yield _FileGroup(
        deliveries,
        ~is_large,
        flagged_df,
        small_files_df.select("*", exploded_records).filter("number > 0"),
    )

    if _all_files_below_size(spark, deliveries, size_threshold):
        return
    lines_df = read_text(is_large, lineSep="\n")
    if not lines_df.isEmpty():
        headers_df, *record_dfs = prescan_files(
            lines_df, _get_allowed_widths(first_delivery.dataset)
        )
        large_files_df = _with_layout(headers_df, first_delivery)
        joined_dfs = (
            lookup_join(df, large_files_df, ["file"], "inner", salted=True)
            for df in record_dfs
        )
        renamed_dfs = (df.withColumnRenamed("text", "record") for df in joined_dfs)
        yield _FileGroup(deliveries, is_large, large_files_df, *renamed_dfs)


def _read_file_group(
    spark: SparkSession,
    group: _FileGroup,
    layouts: dict[tuple[str, str], Row],
    options: CsvOptions,
) -> Iterator[DataFrame]:
    """Yield one CSV scan per distinct header for the scannable files, then the remaining rows."""
    first_delivery = group.deliveries[0]
    is_line_based = group.set_aside is not None
    if not (options.multiline or is_line_based):
        # A whole-file CSV scan would accept quoted line breaks even though multiline is disabled.
        yield _split_records(group.records, first_delivery, options)
        return
    paths_by_header = defaultdict(list)
    unscannable_files = []
    for delivery in group.deliveries:
        if layout := layouts.get((delivery.folder, delivery.source_file)):
            paths_by_header[tuple(layout.header), tuple(layout.positions)].append(
                delivery.path
            )
            unscannable_files += layout.unscannable

    scan_filter = group.of_this_size & ~col("_metadata.file_path").isin(
        unscannable_files
    )
    for (header, positions), paths in paths_by_header.items():
        reader = spark.read.options(
            basePath=first_delivery.folder, encoding=options.encoding
        )
        reader.option("multiLine", not is_line_based)
        partition_columns = ["source_file"] * first_delivery.entry.is_folder
        scanned_df, values = scan_records(
            reader, map(exact_pattern, paths), header, partition_columns
        )
        fields = (
            (
                lit(NO_PARENT)
                if position == MISSING_FIELD_POSITION
                else values[position]
            ).alias(name)
            for name, position in zip(
                DATASET_FIELDS[first_delivery.dataset], positions, strict=True
            )
        )
        yield scanned_df.filter(scan_filter).select(
            _get_source_file_column(first_delivery),
            *_get_path_metadata_columns(first_delivery),
            *fields,
        )
    if unscannable_files or not paths_by_header:
        yield _split_records(
            group.records.filter(col("file").isin(unscannable_files)),
            first_delivery,
            options,
        )
    if is_line_based:
        yield _split_records(group.set_aside, first_delivery, options)


def _get_allowed_widths(dataset: str) -> range:
    width = len(DATASET_FIELDS[dataset])
    if dataset == "registry":
        return range(width - 1, width + len(OPTIONAL_REGISTRY_HEADERS) + 1)
    return range(width, width + 1)


def _all_files_below_size(
    spark: SparkSession, deliveries: Sequence[Delivery], size_threshold: int
) -> bool:
    """Return whether the files are few enough to list and all estimated sizes are below the threshold."""
    fs = FileSystem(spark, deliveries[0].folder)
    listing = (file for delivery in deliveries for file in fs.sizes(delivery.path))
    sizes = [
        size * GZIP_RATIO ** name.endswith(".gz")
        for name, size in islice(listing, MAX_FILES_FOR_SIZE_CHECK)
    ]
    return (
        len(sizes) < MAX_FILES_FOR_SIZE_CHECK and max(sizes, default=0) < size_threshold
    )


def _decode_text(df: DataFrame, encoding: str) -> DataFrame:
    if encoding.upper() != "UTF-8":
        decoded = decode(col("value").cast("binary"), encoding)
        return df.withColumn("text", decoded).drop("value")
    encoding_error = when(~is_valid_utf8("value"), "text that is not UTF-8")
    return df.filter(_raise_if_malformed(encoding_error)).withColumnRenamed(
        "value", "text"
    )


def _with_layout(files_df: DataFrame, delivery: Delivery) -> DataFrame:
    """Parse each ``header`` and add the field ``positions`` and any validation error (``fault``)."""
    dataset = lit(delivery.dataset)
    header = col("header")
    error = coalesce(
        get_header_error(dataset, col("positions")),
        get_column_name_error(dataset, header),
    )
    return (
        files_df.filter(header.isNotNull())
        .withColumn("header", _evaluate_once(split_fields(header)))
        .withColumn(
            "positions", get_field_positions(dataset, lit(delivery.kind), header)
        )
        .withColumns(
            {"fault": error, "width": F.size(header), "place": lit(delivery.folder)}
        )
    )


def _validate_layouts(groups: Sequence[_FileGroup]) -> dict[tuple[str, str], Row]:
    """Validate headers; return each delivery's ``header``, ``positions`` and ``unscannable`` files."""
    columns = [
        "place",
        "source_file",
        "file",
        "header",
        "positions",
        "fault",
        "scannable",
    ]
    headers_df = union_sources(group.headers.select(columns) for group in groups)
    mismatch_error = when(
        F.min("header") != F.max("header"), "a difference between its parts"
    )
    layouts_df = headers_df.groupBy("place", "source_file").agg(
        coalesce(F.min("fault"), mismatch_error).alias("fault"),
        F.min("header").alias("header"),
        F.min("positions").alias("positions"),
        collect_set(when(~col("scannable"), col("file"))).alias("unscannable"),
    )
    layouts = {(row.place, row.source_file): row for row in layouts_df.collect()}
    for (folder, name), layout in sorted(layouts.items()):
        if layout.fault:
            header = ",".join(layout.header)
            raise MalformedFileError(
                f"{name} in {folder}: {layout.fault} in the header {header}"
            )
    return layouts


def _get_path_metadata_columns(delivery: Delivery) -> list[Column]:
    """Return literal columns for the metadata inferred from a delivery's path."""
    metadata = {"kind": delivery.kind, "school_year": delivery.school_year}
    return [
        lit(value).alias(name) for name, value in metadata.items() if value is not None
    ]


def _split_records(
    records_df: DataFrame, delivery: Delivery, options: CsvOptions
) -> DataFrame:
    """Parse records into named columns by regex, failing on extra fields or an unclosed quote."""
    record = col("record")
    error = when(has_unclosed_quote(record), "a quote that never closes").when(
        F.size("values") > col("width"), "more fields than the header"
    )
    if not options.multiline:
        error = error.when(record.contains("\n"), "a line break inside quotes")

    def get_value_at(position: Column) -> Column:
        return when(position == MISSING_FIELD_POSITION, NO_PARENT).otherwise(
            get("values", position)
        )

    # Keep each field to a single lookup, or the generated method gets too large to JIT-compile.
    fields = (
        get("values", index).alias(name)
        for index, name in enumerate(DATASET_FIELDS[delivery.dataset])
    )
    return (
        records_df.withColumn("values", _evaluate_once(split_fields(record)))
        .filter(_raise_if_malformed(concat(error, lit(" at "), left(record, lit(40)))))
        .withColumn("values", _evaluate_once(transform("positions", get_value_at)))
        .select("source_file", *_get_path_metadata_columns(delivery), *fields)
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that filter pushdown cannot cause it to be recomputed."""
    return explode(array(expr))


def _raise_if_malformed(error: Column) -> Column:
    """Build a predicate that is true if ``error`` is null and otherwise raises with the file name."""
    message = format_string(f"{_MALFORMED_FILE_PREFIX}%s: %s", "source_file", error)
    return assert_true(error.isNull(), message).isNull()


def _get_source_file_column(delivery: Delivery) -> Column:
    """Return ``Delivery.source_file`` as a column, decoding the scan's URL-encoded file names."""
    if delivery.entry.is_folder:
        return col("source_file")
    encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return regexp_replace(url_decode(encoded_name), r"\.gz\z", "").alias("source_file")
