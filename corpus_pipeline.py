"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the previous stage's output. Labelled examples and the benchmark are read from
the data folder. Every stage processes texts without truncation and accepts empty input. The filter
stages preserve all input columns, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from aulario.llm import queries
from aulario.llm.byte_pairs import read_vocabulary
from aulario.llm.decontamination import mark_benchmark_passages
from aulario.llm.language import UNDETERMINED, identify_language
from aulario.llm.near_duplicates import drop_near_duplicates
from aulario.llm.packing import assemble_sequences, tokenize_and_chunk, pack_best_fit
from aulario.llm.toxicity import score_toxicity
from aulario.session import get_session
from aulario.sources.scratch import Snapshot

# Minimum probability of the predicted language. Low enough to keep texts in two known languages.
MIN_LANGUAGE_SCORE = 0.4

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, lack letters or a dominant language, or match no known language.

    Texts scoring exactly at a threshold are kept. Duplicate rows are all kept or all dropped.
    """
    scored_df = identify_language(
        _wrap_documents(docs), queries.fitted_language_model(spark, sf_dir)
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _filter_documents(
        scored_df, is_identified & (col("familiarity") >= queries.FAMILIARITY_THRESHOLD)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept.

    Texts scoring exactly at the threshold are dropped. Duplicate rows are all kept or all dropped.
    """
    scored_df = score_toxicity(
        _wrap_documents(docs), queries.fit_toxicity_lexicon(spark, sf_dir)
    )
    return _filter_documents(scored_df, col("score") < queries.TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Null and empty texts count as duplicates of each other. Rows with a null ID are dropped, and
    identical rows are reduced to one. The similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages. Null and empty texts are kept.

    The entire document is dropped because the text around a test question often reveals the
    answer. Duplicate rows are all kept or all dropped. An empty benchmark drops nothing.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return _filter_documents(
        mark_benchmark_passages(_wrap_documents(docs), benchmark), col("n_hit") == 0
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per chunk, with a token ID checksum.

    Null texts are treated as empty, long texts are split into chunks, and duplicate rows are each
    packed. Chunks of equal length are placed in input order.
    """
    return queries.packing_manifest(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return one row per training sequence with its token IDs."""
    return assemble_sequences(
        pack_best_fit(tokenize_and_chunk(docs, read_vocabulary()))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] | None = None
) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in stages or STAGES:
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the text and a struct of the full row, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


def _filter_documents(scored_df: DataFrame, condition: Column) -> DataFrame:
    return scored_df.filter(condition).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    sequences = run(
        get_session(), arguments.data_folder, [*STAGES[:-1], ("packing", pack_tokens)]
    )
    sequences.write.parquet(arguments.output_folder)
