"""CSV parsing is independent of file size, compression and splitting. All files are synthetic."""

import csv
import io
import itertools
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, spark_partition_id

from aulario.sources.deliveries import (
    CsvOptions,
    MalformedFileError,
    find_deliveries,
    malformed_files_reported,
    read_deliveries,
)
from tests.comparing import assert_same_rows
from tests.made_up import make_csv_text, write_files
from tests.plan_checks import get_physical_plan

HEADER = [f"COLUMN {number}" for number in range(16)]
RECORD = "S,1" + ",v" * 14


@pytest.fixture(params=["held whole", "cut up"])
def any_size(request, set_conf):
    """Return options that treat no file as large, or all as large with records spanning splits."""
    if request.param == "held whole":
        return CsvOptions()
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    return CsvOptions(large_file_bytes=1)


def read(spark, input_dir, options):
    return read_deliveries(spark, find_deliveries(spark, input_dir), options)[
        "adoptions"
    ]


def make_random_records(seed):
    """Generate CSV records with edge-case values and random quoting and line endings."""
    rng = random.Random(seed)
    edge_cases = [
        "",
        " ",
        'a "b", c',
        "\\",
        "one\ntwo",
        "\n",
        "a\r\nb",
        'x\n\n"y",\nz',
        "long\n" * 1000,
    ]
    weights = [150, 30, 5, 5, 5, 3, 2, 2, 2, 0.2]
    rows = [[n, *rng.choices(["v", *edge_cases], weights, k=15)] for n in range(60)]
    rows = [row[: rng.choice([16] * 8 + [0, 1, 9])] for row in rows] + [HEADER]
    return [
        make_csv_text(
            [row], lineterminator="\r\n", quoting=rng.choice([0, csv.QUOTE_ALL])
        )[:-2]
        + rng.choice(["\n", "\r\n"])
        for row in rows
    ]


def test_plain_gzipped_and_multipart_files_yield_same_rows(spark, tmp_path, any_size):
    header = ",".join(HEADER)
    cases = {
        "crlf then lf": (f"{header}\r\n", [f"{RECORD}\n"] * 1000),
        "lf then crlf": (f"{header}\n", [f"{RECORD}\r\n"] * 4),
        "no last break": (f"{header}\r\n", [f"{RECORD}\r\n", f'{RECORD[:-1]}"a\r\nb"']),
        "stray quotes": (f"\n{header}\n", ['5" disk\n', '"a\nb",7" disk\n', 'x"\n']),
        "record in a field": (
            f"{header}\n",
            [f'"a\n{RECORD}\nb"\n', f'"c\n{RECORD[:-1]}"d"\n'],
        ),
        "carriage returns": (f"{header}\r", ["a\r", '"b\nc"\r', f"{RECORD}\r"]),
        "marked": (
            "\N{BYTE ORDER MARK}" + make_csv_text([HEADER], quoting=1),
            make_random_records(1),
        ),
        "random": (f"{header}\n", make_random_records(2)),
        "header like data": (f"{RECORD}\n", [f"{RECORD}\n"] * 300),
        "no numbers": (f"{header}\n", [f"S{',v' * 15}\n"] * 300),
    }
    files, expected = {}, []
    for name, (header_line, lines) in cases.items():
        content = header_line + "".join(lines)
        midpoint = len(lines) // 2
        files |= {
            f"adoptions/{name} plain": content,
            f"adoptions/{name} packed.gz": content,
            f"adoptions/source_file={name} in parts/1.csv": header_line
            + "".join(lines[:midpoint]),
            f"adoptions/source_file={name} in parts/2.csv.gz": header_line
            + "".join(lines[midpoint:]),
        }
        rows = list(filter(None, csv.reader(io.StringIO("".join(lines), newline=""))))
        for variant in ("plain", "packed", "in parts"):
            expected += [
                (f"{name} {variant}", *(row + [None] * 16)[:16]) for row in rows
            ]
    write_files(tmp_path, files)
    assert_same_rows(read(spark, tmp_path, any_size).collect(), expected)


def test_large_file_materializes_only_irregular_lines(spark, tmp_path, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(pq.read_table(path.removeprefix("file:")).num_rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    records = f"{RECORD}\n" * 5000 + f'S,"two\nlines"{RECORD[3:]}\nshort\n'
    write_files(tmp_path, {"ALTA.csv": make_csv_text([HEADER]) + records * 2})
    df = read(spark, tmp_path, CsvOptions(large_file_bytes=1))
    assert df.count() == 10_004 and df.filter("school_code = 'S'").count() == 10_002
    assert 0 < sum(row_counts) < 20
    assert "FileScan csv" in get_physical_plan(
        df
    ) and "FileScan text" not in get_physical_plan(df)


def test_large_file_reassembles_multiline_records_in_parallel(
    spark, tmp_path, set_conf, monkeypatch
):
    rows_per_task = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        parts = pq.ParquetDataset(path.removeprefix("file:")).fragments
        rows_per_task.extend(part.count_rows() for part in parts)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    set_conf({"spark.sql.files.maxPartitionBytes": "4000"})
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [["S", "1", f"two\nlines {number}", *"v" * 13] for number in range(600)]
    write_files(tmp_path, {"ALTA.csv": make_csv_text([HEADER, *rows])})
    assert_same_rows(
        read(spark, tmp_path, CsvOptions()).drop("source_file").collect(), rows
    )
    assert max(rows_per_task) < len(rows) / 2


def test_only_irregular_part_files_fall_back_to_regex_parsing(
    spark, tmp_path, any_size
):
    parts = {"100% [plain]+.csv": RECORD, "100% [odd]+.csv": f'{RECORD[:-1]}"a"b'}
    parts_dir = tmp_path / "adoptions/source_file=a b"
    write_files(
        parts_dir,
        {name: f"{make_csv_text([HEADER])}{line}\n" for name, line in parts.items()},
    )
    df = read(spark, tmp_path, any_size).select("source_file", "recommended")
    assert df.collect() == [("a b", "v"), ("a b", "ab")]
    assert "FileScan csv" in get_physical_plan(
        df
    ) and "FileScan text" in get_physical_plan(df)


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_well_formed_records_round_trip_through_native_csv_scan(
    spark, tmp_path, any_size, encoding
):
    alphabet = 'à", \\\t#\x01'
    values = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [[value, "1", *[value] * 14] for value in values]
    rows += [["S", *"1" * 7, f"{value}\n{value}", *"v" * 7] for value in values]
    dialects = itertools.product(["\n", "\r\n"], [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    texts = [
        make_csv_text(rows, lineterminator=ending, quoting=quoting)
        for ending, quoting in dialects
    ]
    (tmp_path / "ALTA.csv").write_bytes(
        "".join([make_csv_text([HEADER]), *texts]).encode(encoding)
    )
    df = read(spark, tmp_path, replace(any_size, encoding=encoding)).drop("source_file")
    assert "FileScan csv" in get_physical_plan(
        df
    ) and "FileScan text" not in get_physical_plan(df)
    assert_same_rows(df.collect(), rows * 4)


@pytest.mark.parametrize(
    ("record", "complaint"),
    [("ATTIVITÀ", "not UTF-8"), ('S,"open\nS,v', "never closes")],
)
def test_malformed_file_error_includes_file_name(
    spark, tmp_path, any_size, record, complaint
):
    (tmp_path / "ALTA.csv").write_text(
        f"{make_csv_text([HEADER])}{RECORD}\n{record}\n", "latin-1"
    )
    error_pattern = f"ALTA.csv.*{complaint}"
    with pytest.raises(
        MalformedFileError, match=error_pattern
    ), malformed_files_reported():
        read(spark, tmp_path, any_size).collect()


def test_large_latin1_files_and_parts_are_read_in_parallel_despite_stray_quote(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "4000"})
    text = make_csv_text([HEADER]) + f"CITTÀ{RECORD[1:]}\n" * 400
    (tmp_path / "adoptions/source_file=parts").mkdir(parents=True)
    for name, suffix in [
        ("clean", ""),
        ("stray", 'CITTÀ,5" disk\n'),
        ("source_file=parts/1", ""),
    ]:
        (tmp_path / "adoptions" / name).write_text(text + suffix, "latin-1")
    df = read(spark, tmp_path, CsvOptions("ISO-8859-1"))
    df = df.withColumn("task", spark_partition_id())
    actual = (
        df.groupBy("source_file", "school_code")
        .agg(count_distinct("task") >= 4)
        .collect()
    )
    assert_same_rows(
        actual, [(name, "CITTÀ", True) for name in ("clean", "stray", "parts")]
    )
