"""Read, decompress and validate gzip or uncompressed files stored as binary payloads."""

import codecs
import csv
import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    substring_index,
    try_validate_utf8,
    when,
)

from aulario.sources.deliveries import DeliveryError

CHUNK_BYTES = 2 * 2**20
DECOMPRESSED_BYTES_PER_BATCH = 16 * 2**20
MAX_RECORD_BYTES = 32 * 2**20

# Each file's raw bytes are loaded into a single row. Spark's row size limit is twice this value.
MAX_FILE_BYTES = 2**30


def read_payloads(
    spark: SparkSession, folder: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read each file in a folder as a row with ``file_name`` and a binary ``payload``.

    Raises ``DeliveryError`` if a file exceeds ``max_bytes`` on disk. The decompressed size is not
    limited.
    """
    files = spark.read.format("binaryFile").load(folder)
    if oversized := files.filter(col("length") > max_bytes).select("path").first():
        raise DeliveryError(
            f"{oversized.path} is too large for a row; build or import it instead"
        )
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("payload"),
    )


def decompress_archives(
    archives: DataFrame,
    batch_bytes: int = DECOMPRESSED_BYTES_PER_BATCH,
    piece_bytes: int = CHUNK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Replace each CSV file's binary ``payload`` with its decoded text in ``body``.

    A ``file_name`` ending in ``.gz`` indicates single- or multi-member gzip, which is decompressed
    as a stream. Content larger than ``piece_bytes`` is split into chunks, one per row, indexed by
    ``piece``. Each chunk repeats the header and contains only complete records.

    An unreadable row has a null body and an error code in ``fault``, which invalidates the whole
    file: ``bad_gzip`` if the archive is invalid, truncated or fails its checksum, ``bad_encoding``
    if the text is not UTF-8, ``long_record`` if a record does not end within ``max_record_bytes``.

    Spark has no built-in function to decompress a column value, so that step runs in Python. Its
    output is flushed every ``batch_bytes``.
    """

    def split_at_record_boundaries(stream: BinaryIO) -> Iterator[bytes]:
        # Latin-1 round-trips any bytes, and splitting at a newline never breaks a UTF-8 character.
        text_stream = io.TextIOWrapper(stream, "latin-1", newline="")
        chunk = bytearray()
        max_chunk_bytes = piece_bytes + max_record_bytes

        def read_lines() -> Iterator[str]:
            while line := text_stream.readline(max_chunk_bytes):
                chunk.extend(line.encode("latin-1"))
                if len(chunk) >= max_chunk_bytes:
                    raise csv.Error("a record does not end")
                yield line

        csv.field_size_limit(max_chunk_bytes)
        records = filter(None, csv.reader(read_lines()))
        next(records, None)
        header_end = len(chunk)
        for _ in records:
            if len(chunk) >= piece_bytes:
                yield bytes(chunk)
                del chunk[header_end:]
        yield bytes(chunk)

    def read_chunks(
        name: str, payload: pa.Buffer
    ) -> Iterator[tuple[bytes | None, str | None]]:
        reader = pa.BufferReader(payload)
        stream = (
            gzip.GzipFile(mode="rb", fileobj=reader) if name.endswith(".gz") else reader
        )
        try:
            if len(head := stream.read(piece_bytes + 1)) <= piece_bytes:
                yield head, None
                return
            stream.seek(len(codecs.BOM_UTF8) * head.startswith(codecs.BOM_UTF8))
            yield from ((chunk, None) for chunk in split_at_record_boundaries(stream))
        except (OSError, EOFError, zlib.error):
            yield None, "bad_gzip"
        except csv.Error:
            yield None, "long_record"

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, buffered_bytes = [], 0
            for row_index, (name, payload) in enumerate(
                zip(batch["file_name"], batch["payload"])
            ):
                for i, (body, error) in enumerate(
                    read_chunks(name.as_py(), payload.as_buffer())
                ):
                    if buffered_bytes >= batch_bytes:
                        yield build_output_batch(batch, chunks)
                        chunks, buffered_bytes = [], 0
                    chunks.append((row_index, i, body, error))
                    buffered_bytes += len(body or b"")
            yield build_output_batch(batch, chunks)

    def build_output_batch(
        batch: pa.RecordBatch, chunks: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, chunk_indices, bodies, errors = zip(*chunks)
        return (
            batch.drop_columns("payload")
            .take(list(row_indices))
            .append_column("piece", pa.array(chunk_indices, pa.int32()))
            .append_column("body", pa.array(bodies, pa.binary()))
            .append_column("fault", pa.array(errors, pa.string()))
        )

    schema = archives.drop("payload").schema.toNullable()
    schema = schema.add("piece", "integer").add("body", "binary").add("fault", "string")
    return (
        archives.mapInArrow(decompress_batches, schema)
        .withColumn("body", try_validate_utf8(col("body").cast("string")))
        .withColumn("fault", coalesce("fault", when(isnull("body"), "bad_encoding")))
    )


def verify_archives(archives: DataFrame) -> DataFrame:
    """Replace each file's ``payload`` with the results of gzip and UTF-8 validation.

    The ``status`` is ``bad_archive``, ``bad_text`` or ``ok``. Unless decompression fails, the row
    also has ``content_bytes``, ``bad_lines`` (the number of invalid UTF-8 lines) and
    ``first_bad_line`` (1-based). Files are streamed line by line, so the full decompressed content
    is never held in memory.
    """
    metric_columns = ["content_bytes", "bad_lines", "first_bad_line"]

    def verify(
        name: str, payload: bytes
    ) -> tuple[str, int | None, int | None, int | None]:
        is_gzip = name.endswith(".gz")
        stream = io.BytesIO(payload)
        corrupt_result = ("bad_archive", None, None, None)
        if is_gzip and not payload:
            return corrupt_result
        content_bytes = 0
        bad_lines = 0
        first_bad_line = None
        try:
            for line_no, line in enumerate(
                gzip.GzipFile(fileobj=stream) if is_gzip else stream, 1
            ):
                content_bytes += len(line)
                try:
                    line.decode()
                except UnicodeDecodeError:
                    bad_lines, first_bad_line = bad_lines + 1, first_bad_line or line_no
        except (OSError, EOFError, zlib.error):
            return corrupt_result
        return (
            "bad_text" if bad_lines else "ok",
            content_bytes,
            bad_lines,
            first_bad_line,
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["file_name"], batch["payload"])
            status, *metrics = zip(
                *(verify(name.as_py(), body.as_py()) for name, body in files)
            )
            output_batch = batch.drop_columns("payload").append_column(
                "status", pa.array(status)
            )
            for name, values in zip(metric_columns, metrics):
                output_batch = output_batch.append_column(
                    name, pa.array(values, pa.int64())
                )
            yield output_batch

    schema = archives.drop("payload").schema.toNullable().add("status", "string")
    for name in metric_columns:
        schema = schema.add(name, "long")
    return archives.mapInArrow(verify_batches, schema)
