"""Batch and streaming readers for the Parquet tables in a data folder."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aulario.editions import EDITIONS, Edition
from aulario.functions.corrections import corrected_isbn
from aulario.schemas import RAW_TABLE_SCHEMAS
from aulario.sources.filesystem import FileSystem
from aulario.sources.typed import clean_enrolment, normalize_schools

MAX_BYTES_PER_TRIGGER = 64 * 2**30

# By default, the file source ignores files with a timestamp over a week older than the latest file.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class DataFolder:
    """A folder in which each table is a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.path}/{table}.parquet"

    def raw(self, table: str, edition: Edition | None = None) -> DataFrame:
        """Read a raw table, optionally filtered to one edition."""
        df = self.spark.read.schema(RAW_TABLE_SCHEMAS[table]).parquet(
            self.location(table)
        )
        return df if edition is None else df.where(col("edition") == edition.year)

    def stream(
        self, table: str, bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Read a table as a file stream, splitting any backlog into size-limited micro-batches."""
        path = self.location(table)
        if FileSystem(self.spark, path).is_file(path):
            # The streaming file source only accepts a single file as a glob pattern.
            path = f"{self.path}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(RAW_TABLE_SCHEMAS[table]).option(
            "maxFileAge", MAX_FILE_AGE
        )
        return reader.option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)

    def adoptions(self, edition: Edition | None = None) -> DataFrame:
        """Read raw adoptions, optionally filtered to one edition."""
        return self.raw("adoptions", edition)

    def corrected_adoptions(self, edition: Edition | None = None) -> DataFrame:
        """Read adoptions for one or all editions, applying each edition's ISBN corrections."""
        editions = EDITIONS if edition is None else [edition]
        return self.adoptions(edition).withColumn("isbn", corrected_isbn(editions))

    def schools(self, edition: Edition | None = None) -> DataFrame:
        """Read the registry as a typed schools table, optionally filtered to one edition."""
        return normalize_schools(self.raw("school_registry", edition))

    def enrolment(self) -> DataFrame:
        """Read the head counts as a typed enrolment table."""
        return clean_enrolment(self.raw("enrolment"))

    def listed_books(self) -> DataFrame:
        """Read the ISBNs of the books tracked by the reports."""
        return self.raw("listed_books")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals that has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
