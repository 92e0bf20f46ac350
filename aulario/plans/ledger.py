"""Ledger of loaded files, with per-file metrics collected during the write."""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, call_function, concat_ws, lit, when

from aulario.sources.deliveries import Delivery
from aulario.sources.tables import create_literal_df

FILE_COLUMNS = "dataset string, source_file string, kind string, school_year int"
MEASURES = (
    "rows_loaded",
    "rows_rejected",
    "masked_rows",
    "students",
    "students_irc_masked",
)
LEDGER_COLUMNS = ", ".join([FILE_COLUMNS, *(f"{name} bigint" for name in MEASURES)])

# A published count has at most nine digits.
HEAD_COUNT_BITS = (10**9).bit_length()

# Columns that, together with the file name, uniquely identify a file within its dataset.
_TAGS = {"adoptions": [], "registry": ["kind"], "enrolment": ["school_year"]}


def head_count_bits(head_count: Column) -> list[Column]:
    """Encode a head count as a measure: one boolean column per bit, least significant first."""
    return [
        head_count.bitwiseAND(1 << bit_index) != 0
        for bit_index in range(HEAD_COUNT_BITS)
    ]


class LoadMetrics:
    """Collects per-file metrics with Spark observations to avoid rescanning the tables."""

    def __init__(self, deliveries: Sequence[Delivery]):
        self._deliveries = deliveries
        self._observations: list[tuple[str, Observation]] = []

    def watch(
        self, rows: DataFrame, dataset: str, **measures: Sequence[Column]
    ) -> DataFrame:
        """Return ``rows`` with an observation that sums each measure per file on the first action.

        Each measure is a sequence of conditions weighted 1, 2, 4 and so on. An observation can
        count by file but not sum by file, and this encoding avoids a separate aggregate per file.

        Avoid a downstream shuffle: the tasks before it may be rerun and double-count rows.
        """
        file_key = concat_ws("/", *_TAGS[dataset], "source_file")
        # With a counter for every file and one for null, this sketch is exact.
        num_counters = lit(len(self._deliveries) + 1)

        def count_by_file(condition: Column) -> Column:
            return call_function(
                "approx_top_k", when(condition, file_key), num_counters, num_counters
            )

        counts = (
            array(*map(count_by_file, bits)).alias(name)
            for name, bits in measures.items()
        )
        self._observations.append((dataset, observation := Observation()))
        return rows.observe(observation, *counts)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Return one row of totals per delivery. All observed DataFrames must be written first."""
        totals = defaultdict(Counter)
        for dataset, observation in self._observations:
            for measure, bits in observation.get.items():
                for bit_index, counts in enumerate(bits):
                    for file_key, count in counts:
                        totals[dataset, file_key][measure] += count << bit_index

        def build_entry(delivery: Delivery) -> tuple:
            tags = (str(getattr(delivery, tag)) for tag in _TAGS[delivery.dataset])
            file_totals = totals[
                delivery.dataset, "/".join([*tags, delivery.source_file])
            ]
            return *delivery.identity, *(file_totals[measure] for measure in MEASURES)

        return create_literal_df(
            spark, map(build_entry, self._deliveries), LEDGER_COLUMNS
        ).coalesce(1)
