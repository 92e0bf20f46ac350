"""Small files are loaded or rejected atomically. All files, even corrupt ones, are synthetic."""

import codecs
import csv
import gzip
import io
import itertools
import random
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from aulario.plans import queries
from aulario.plans.file_loads import REJECTED_FILES, load_files
from aulario.schemas import ADOPTION_FIELDS, REGISTRY_HEADERS
from aulario.sources.archives import read_payloads, decompress_archives, verify_archives
from aulario.sources.deliveries import DeliveryError
from aulario.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_adoption_fields,
    make_adoption_csv,
    make_csv_text,
    make_df,
    records,
)


def load(spark, dataset, bodies, **metadata):
    files = [
        {"file_name": name, "body": body, **metadata} for name, body in bodies.items()
    ]
    warehouse = Warehouse(spark)
    df = load_files(warehouse, make_df(spark, "csv_files", files), dataset)
    return df, dict(
        warehouse.read(REJECTED_FILES).select("file_name", "reason").collect()
    )


def test_adoption_columns_are_mapped_by_position(spark):
    full_row = make_adoption_fields(grade=" 2", title='say "hi",\nok', price="")
    df, rejected = load(
        spark,
        "adoptions",
        {
            "renamed": make_csv_text([range(16), full_row, ["S1", "1ª"]]),
            "header only": make_adoption_csv(),
            "nothing": "",
            "narrow": make_csv_text([range(15), full_row[:15]]),
            "long": make_adoption_csv(full_row, [*full_row, ""]),
        },
    )
    assert_same_rows(
        df.select("file_name", "grade", "title", "price").collect(),
        [("renamed", 2, 'say "hi",\nok', ""), ("renamed", None, None, None)],
    )
    assert rejected == {
        "nothing": "empty",
        "narrow": "bad_width",
        "long": "long_record",
    }


def test_second_load_ingests_only_new_and_corrected_files(spark):
    valid_csv = make_adoption_csv(make_adoption_fields())
    warehouse = Warehouse(spark)
    for batch in [
        [("a", 202425, valid_csv), ("b", 202425, "broken")],
        [("a", 202425, valid_csv), ("b", 202425, valid_csv), ("a", 202526, valid_csv)],
    ]:
        files = make_df(spark, "csv_files", records("file_name edition body", *batch))
        df = load_files(warehouse, files, "adoptions")
    assert_same_rows(
        df.select("file_name", "edition").collect(),
        [("a", 202425), ("b", 202425), ("a", 202526)],
    )


def test_private_registry_inserts_missing_parent_code_after_province(spark):
    columns = [name for name in REGISTRY_HEADERS if name != "parent_code"]
    header = [REGISTRY_HEADERS[name] for name in columns]
    df, rejected = load(
        spark,
        "registry",
        {
            "plain": make_csv_text(
                [["SEDESCOLASTICA", *header], ["dropped", *columns]]
            ),
            "own parent": make_csv_text(
                [[*header, "CODICEISTITUTORIFERIMENTO"], [*columns, "IC1"]]
            ),
            "unknown column": make_csv_text([[*header, "NOTE"]]),
        },
        kind="PARITARIA",
    )
    assert_same_rows(
        df.select(
            "file_name", "province", "parent_code", "school_code", "website"
        ).collect(),
        [
            ("plain", "province", "§", "school_code", "website"),
            ("own parent", "province", "IC1", "school_code", "website"),
        ],
    )
    assert rejected == {"unknown column": "bad_width"}


def test_imputes_one_masked_count_per_row(spark):
    header = "CODICESCUOLA,NUMEROSTUDENTI,STUDENTIIRC\n"
    df, rejected = load(
        spark,
        "enrolment",
        {
            "sound": header + "A,100,80\nB,20,<=3\nC,<=3,2\nD,<=3,<=3\nE,9\n",
            "no total": header + "A,100,80\nB,n.d.,1\n",
            "swapped": "CODICESCUOLA,STUDENTIIRC,NUMEROSTUDENTI\nA,80,100\n",
        },
    )
    assert_same_rows(
        df.select("school_code", "students", "irc_students", "quality_flag").collect(),
        [
            ("A", 100, 80, None),
            ("B", 20, 3, "STUDENTIIRC<=3"),
            ("C", 3, 2, "NUMEROSTUDENTI<=3"),
            ("D", 3, None, "NUMEROSTUDENTI<=3"),
            ("E", 9, None, None),
        ],
    )
    assert rejected == {"no total": "bad_total", "swapped": "bad_header"}


def test_corrupt_archives_are_rejected(spark):
    text = make_adoption_csv(make_adoption_fields(title="CITTÀ"))
    raw = text.encode()
    compressed = gzip.compress(raw)
    mid_char_offset = raw.index("À".encode()) + 1
    archives = records(
        "file_name payload",
        ("plain.csv", raw),
        ("packed.csv.gz", compressed),
        (
            "members.gz",
            gzip.compress(raw[:mid_char_offset]) + gzip.compress(raw[mid_char_offset:]),
        ),
        ("cut.gz", compressed[:-12]),
        ("checksum.gz", compressed[:-8] + bytes(4) + compressed[-4:]),
        ("not packed.gz", raw),
        ("latin.gz", gzip.compress(text.encode("latin-1"))),
        ("nothing.gz", gzip.compress(b"")),
    )
    files = decompress_archives(
        make_df(spark, "gzip_archives", archives).coalesce(1), batch_bytes=500
    )
    warehouse = Warehouse(spark)
    df = load_files(warehouse, files, "adoptions")
    assert dict(df.select("file_name", "title").collect()) == dict.fromkeys(
        ["plain.csv", "packed.csv.gz", "members.gz"], "CITTÀ"
    )
    assert dict(
        warehouse.read(REJECTED_FILES).select("file_name", "reason").collect()
    ) == {
        "cut.gz": "bad_gzip",
        "checksum.gz": "bad_gzip",
        "not packed.gz": "bad_gzip",
        "latin.gz": "bad_encoding",
        "nothing.gz": "empty",
    }


def test_chunked_files_yield_same_rows_and_are_rejected_atomically(spark):
    titles = [f'È {number} "a",\r\nb\n' * (number % 3) for number in range(200)]
    rows = (make_adoption_fields(title=title) for title in titles)
    raw = codecs.BOM_UTF8 + make_adoption_csv(*rows, quoting=csv.QUOTE_ALL).encode()
    compressed = gzip.compress(raw)
    wide_record = b"," * 16 + b"\n"
    invalid = {
        "checksum.gz": (
            gzip.compress(raw + wide_record + raw)[:-8] + bytes(8),
            "bad_gzip",
        ),
        "cut.gz": (compressed[:-20], "bad_gzip"),
        "latin.gz": (gzip.compress(raw + b"\xc0"), "bad_encoding"),
        "wide.csv": ((raw + wide_record) * 2, "long_record"),
        "endless.csv": (raw + b'"' + b"line\n" * 5000, "long_record"),
    }
    files = {"plain.csv": raw, "packed.gz": compressed} | {
        name: invalid[name][0] for name in invalid
    }
    archives = make_df(
        spark, "gzip_archives", records("file_name payload", *files.items())
    )
    chunks = decompress_archives(
        archives.coalesce(2), 5000, piece_bytes=1000, max_record_bytes=9000
    )
    assert chunks.agg(F.max(octet_length("body"))).first()[0] < 1300

    warehouse = Warehouse(spark)
    loaded = (
        load_files(warehouse, chunks, "adoptions")
        .select("file_name", "title")
        .collect()
    )
    assert_same_rows(loaded, itertools.product(["plain.csv", "packed.gz"], titles))
    rejected = warehouse.read(REJECTED_FILES).select("file_name", "reason").collect()
    assert_same_rows(
        rejected, [(name, reason) for name, (_, reason) in invalid.items()]
    )


def test_200_mb_of_text_is_decompressed_in_small_chunks(spark, tmp_path):
    rng = random.Random(0)
    titles = (rng.randbytes(120).hex() for _ in range(500))
    rows = (make_adoption_fields(title=title, subtitle="x" * 3700) for title in titles)
    member = gzip.compress(make_csv_text(rows).encode())
    (tmp_path / "large.csv.gz").write_bytes(
        gzip.compress(make_adoption_csv().encode()) + member * 100
    )
    payloads = read_payloads(spark, str(tmp_path))
    chunks = decompress_archives(payloads).withColumn("edition", lit(202425))
    size = octet_length("body")
    metrics = Observation()
    observed_df = chunks.observe(
        metrics, F.sum(size).alias("all"), F.max(size).alias("largest")
    )
    assert load_files(Warehouse(spark), observed_df, "adoptions").count() == 50_000
    assert metrics.get["all"] > 200e6 and metrics.get["largest"] < 3e6


def read_archive(file_name, edition, payload):
    try:
        content = gzip.decompress(payload) if file_name.endswith(".gz") else payload
        text = content.decode("utf-8-sig")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    num_columns = len(ADOPTION_FIELDS)
    if rows and len(rows[0]) == num_columns == max(map(len, rows)):
        for row in rows[1:]:
            school_code, grade, *rest = row + [None] * (num_columns - len(row))
            parsed_grade = (
                int(grade) if re.fullmatch(" *[0-9]{1,9} *", grade or "") else None
            )
            yield file_name, edition, school_code, parsed_grade, *rest


def test_archive_load_matches_stdlib_reference(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        archives = pq.read_table(f"{data_dir}/gzip_archives.parquet").to_pylist()
        expected = [row for archive in archives for row in read_archive(**archive)]
        assert expected
        assert_same_rows(
            queries.load_gzip_archives(spark, data_dir).collect(), expected
        )


def test_rejected_file_is_listed_once_until_corrected(spark):
    warehouse = Warehouse(spark)
    valid_csv = make_adoption_csv(make_adoption_fields())
    for bodies, rejected in [
        ({"a": "x,y", "b": ""}, [("a", "bad_width"), ("b", "empty")]),
        ({"a": ""}, [("a", "empty"), ("b", "empty")]),
        ({"a": valid_csv}, [("b", "empty")]),
    ]:
        files = make_df(spark, "csv_files", records("file_name body", *bodies.items()))
        df = load_files(warehouse, files, "adoptions")
        assert_same_rows(
            warehouse.read(REJECTED_FILES).drop("dataset").collect(), rejected
        )
    assert df.count() == 1


def test_verification_result_is_same_for_gzipped_and_plain_files(spark):
    cases = {
        b"": ("ok", 0, 0, None),
        "\N{BYTE ORDER MARK}\N{REPLACEMENT CHARACTER}\n".encode(): ("ok", 7, 0, None),
        b'head\r\n\n"ATTIVIT\xc0\nok"\n\xed\xa0\x80\n\xc3': ("bad_text", 26, 3, 3),
    }
    files, expected = [], []
    for number, (content, result) in enumerate(cases.items()):
        members = gzip.compress(content[:2]) + gzip.compress(content[2:])
        files += [(f"{number}.csv", content), (f"{number}.csv.gz", members)]
        expected += [(name, 202425, *result) for name, _ in files[-2:]]
    valid_gzip = gzip.compress(b"text")
    for number, corrupt in enumerate(
        [b"", b"plain", valid_gzip[:-3], valid_gzip[:-8] + bytes(8)]
    ):
        files.append((f"damaged {number}.gz", corrupt))
        expected.append((files[-1][0], 202425, "bad_archive", None, None, None))
    archives = make_df(spark, "gzip_archives", records("file_name payload", *files))
    assert_same_rows(verify_archives(archives).collect(), expected)


def test_read_payloads_rejects_file_exceeding_max_bytes(spark, tmp_path):
    (tmp_path / "large.csv").write_text("x" * 100)
    assert read_payloads(spark, str(tmp_path), max_bytes=100).count() == 1
    with pytest.raises(DeliveryError, match="large.csv"):
        read_payloads(spark, str(tmp_path), max_bytes=99)
