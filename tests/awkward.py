"""Synthetic edge-case test data for every table in a data folder."""

import csv
import gzip
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from aulario.editions import EDITION_2024, EDITION_2025
from aulario.schemas import (
    ADOPTION_HEADERS,
    ENROLMENT_HEADERS,
    OPTIONAL_REGISTRY_HEADERS,
    REGISTRY_HEADERS,
)
from tests.made_up import (
    LISTED_BOOKS,
    OTHER_LISTED_ISBN,
    CORRECT_ISBN,
    START_TIME,
    INCORRECT_ISBN,
    make_csv_text,
)


class EdgeCaseTables:
    """Random low-cardinality tables in which duplicates, ties, nulls and cycles are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        """Generate rows for every table in a data folder, keyed by table name."""
        return {
            "adoptions": self._with_repeats(self._adoption() for _ in range(1500)),
            "adoption_reissues": self._with_repeats(
                self._reissue() for _ in range(500)
            ),
            "school_registry": self._with_repeats(self._school() for _ in range(500)),
            "enrolment": self._with_repeats(self._head_count() for _ in range(400)),
            "csv_files": [self._csv_file(f"file {i}.csv") for i in range(90)],
            "gzip_archives": [self._archive(f"archive {i}.csv") for i in range(20)],
            "source_files": [
                {"source_file": name, "dataset": dataset, "received_at": self._time()}
                for name, dataset in [
                    ("a.csv", "adoptions"),
                    ("b b.csv", "enrolment"),
                    ("no adoptions.csv", "adoptions"),
                    ("no schools.csv", "registry"),
                ]
            ],
            "listed_books": LISTED_BOOKS,
        }

    def _any(self, *values: object) -> object:
        return self.random.choice(values)

    def _mostly(self, common_values: Sequence, *edge_cases: object) -> object:
        return (
            self._any(*common_values)
            if self.random.random() < 0.8
            else self._any(None, "", *edge_cases)
        )

    def _with_repeats(self, rows: Iterable[dict]) -> list[dict]:
        rows_with_duplicates = [
            row for row in rows for _ in range(self._any(1, 1, 1, 2, 3))
        ]
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def _code(self) -> str | None:
        if self.random.random() < 0.2:
            return "HOT"
        return self._mostly([f"S{i}" for i in range(60)], "s1", " S2 ", "§", "ÿ")

    def _text(self, *common_values: str) -> str | None:
        # A full-width letter sorts before an emoji by code point, but after it in UTF-16.
        unicode_cases = ("é", "e\N{COMBINING ACUTE ACCENT}", "\uff21", "\N{BLUE BOOK}")
        edge_cases = (" ", "007", 'a "b", c', "two\nlines", "back\\", *unicode_cases)
        return self._mostly(
            common_values, common_values[0].lower(), f"{common_values[0]} ", *edge_cases
        )

    def _time(self) -> datetime:
        hours = self._any(0, 1, 24, 25, 700)
        microseconds = self._any(0, 0, 1)
        return START_TIME + timedelta(hours=hours, microseconds=microseconds)

    def _file(self) -> dict:
        return {
            "source_file": self._any("a.csv", "b b.csv", "c+[1]%20=x.csv", "007"),
            "edition": self._any(202425, 202425, 202425, 202526, 202526, 202324),
        }

    def _year(self) -> int:
        return self._any(201920, 202021, 202122, 202223, 202324, 202425, 202425, 202526)

    def _adoption(self) -> dict:
        subjects = ("STORIA", "ARTE E  IMMAGINE", *EDITION_2024.kept_subjects)
        isbns = (
            CORRECT_ISBN,
            INCORRECT_ISBN,
            OTHER_LISTED_ISBN,
            "9790000000001",
            "9790000000018",
        )
        return self._file() | {
            "school_code": self._code(),
            "grade": self._mostly(
                "12", " 2", "03", "1ª", "6", "-1", "+1", "1\n", "٣", "1" * 10
            ),
            "section": self._mostly("A", "B"),
            "level": self._mostly(["EE", "EE", "MM"], "ee", " EE"),
            "track": self._mostly(["PIENO"]),
            "subject": self._text(*subjects, *EDITION_2025.kept_subjects),
            "isbn": self._mostly(
                isbns, f" {INCORRECT_ISBN}", "T1", f"979{self.random.randrange(30)}"
            ),
            "authors": self._text("AA VV"),
            "title": self._text("T1", "T2", "T3"),
            "subtitle": self._text("ND"),
            "volume": self._mostly("U1"),
            "publisher": self._text("PRIMO", "SECONDO"),
            "price": self._mostly(
                ["7,50", "7.5", "12"], "0", "7,505", "1234567", "7,", " 7", "ND"
            ),
            "newly_adopted": self._mostly(["Si", "No"], "si"),
            "to_buy": self._mostly(["Si", "Si", "No"]),
            "recommended": self._mostly(["No"]),
        }

    def _reissue(self) -> dict:
        version = {
            "reissue_id": self._any(1, 2),
            "issued_at": self._any(START_TIME, self._time()),
        }
        return self._adoption() | version | {"received_at": self._time()}

    def _school(self) -> dict:
        base_fields = {name: self._text("UNO", "DUE") for name in REGISTRY_HEADERS}
        optional_fields = {name: self._text("SI") for name in OPTIONAL_REGISTRY_HEADERS}
        school_types = (
            "SCUOLA PRIMARIA",
            "SCUOLA PRIMARIA",
            "scuola infanzia",
            "LICEO",
        )
        identity_fields = {
            "kind": self._any("PUBBLICA", "PUBBLICA", "PARITARIA"),
            "school_year": self._year() if self.random.random() < 0.95 else None,
            "school_code": self._code(),
            "parent_code": self._code(),
            "school_type": self._text(*school_types),
        }
        return self._file() | base_fields | optional_fields | identity_fields

    def _head_count(self) -> dict:
        edge_cases = (
            "<=3",
            "<=3",
            "<=3",
            "0",
            "0",
            " 9 ",
            "n.d.",
            " <=3",
            "-4",
            "999999999",
        )
        return self._file() | {
            "school_year": self._year(),
            "school_code": self._code(),
            "students": self._mostly(["8", "9", "10"], *edge_cases),
            "irc_students": self._mostly(["4", "7", "7", "6", "007"], *edge_cases),
        }

    def _csv_file(self, name: str) -> dict:
        dataset = self._any("adoptions", "registry", "registry", "enrolment")
        kind = (
            self._any("PUBBLICA", "PARITARIA", None) if dataset == "registry" else None
        )
        return self._file() | {
            "file_name": name,
            "dataset": dataset if self.random.random() < 0.95 else "other",
            "kind": kind,
            "school_year": (
                self._any(self._year(), None) if dataset == "enrolment" else None
            ),
            "body": self._body(dataset, kind),
        }

    def _archive(self, name: str) -> dict:
        csv_bytes = self._body("adoptions", None).encode()
        if self._any(True, False):
            return {"file_name": name, "payload": csv_bytes}
        gzip_members = gzip.compress(csv_bytes[:200]) + gzip.compress(csv_bytes[200:])
        return {"file_name": f"{name}.gz", "payload": gzip_members}

    def _body(self, dataset: str, kind: str | None) -> str:
        make_row, headers = {
            "adoptions": (self._adoption, ADOPTION_HEADERS),
            "registry": (self._school, REGISTRY_HEADERS),
            "enrolment": (self._head_count, ENROLMENT_HEADERS),
        }[dataset]
        columns = list(headers.items())
        optional_columns = (
            list(OPTIONAL_REGISTRY_HEADERS.items()) if dataset == "registry" else []
        )
        if kind == "PARITARIA":
            optional_columns.append(columns.pop(4))
        for column in self.random.sample(
            optional_columns, self.random.randint(0, len(optional_columns))
        ):
            columns.insert(self.random.randint(0, len(columns)), column)
        if self.random.random() < 0.15:
            columns = self._any(columns[:-1], columns + columns[:1], columns[::-1], [])

        lines = [[header for _, header in columns]]
        for row in (
            make_row() for _ in range(self._any(0, 2, 4, 25) if columns else 0)
        ):
            fields = [row[name] for name, _ in columns] + [""]
            field_count_delta = self.random.choices(
                [0, -1, 1 - len(columns), 1], [90, 6, 3, 1]
            )[0]
            lines += [fields[: len(columns) + field_count_delta]] + [[]] * (
                self.random.random() < 0.1
            )
        text = make_csv_text(
            lines,
            lineterminator=self._any("\n", "\r\n"),
            quoting=self._any(csv.QUOTE_ALL, csv.QUOTE_MINIMAL),
        )
        prefix = self._any(
            "", "", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\r\n", "\n"
        )
        return prefix + self._any(text, text.rstrip("\r\n"))
