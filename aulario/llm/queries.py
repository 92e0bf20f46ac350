"""Corpus processing jobs that read their inputs from a data folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label). Rows that a classifier marks ``held_out`` are excluded from its training, so they can be
used to evaluate it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
    try_sum,
)

from aulario.llm.byte_pairs import read_vocabulary
from aulario.llm.decontamination import mark_benchmark_passages
from aulario.llm.language import LanguageModel, identify_language, train_language_model
from aulario.llm.licenses import scan_licenses
from aulario.llm.main_text import extract_main_text, fit_weights_to_markup
from aulario.llm.mixing import assign_round_robin_weights, mix_sources
from aulario.llm.near_duplicates import near_duplicate_classes
from aulario.llm.packing import tokenize_and_chunk, pack_best_fit
from aulario.llm.periodic_runs import collapse_runs, most_repeated
from aulario.llm.quality import score_quality, train_quality_model
from aulario.llm.search import INDEX_OPTIONS, build_index, search
from aulario.llm.toxic_terms import learn_lexicon
from aulario.llm.toxicity import Lexicon, score_toxicity
from aulario.llm.vector_codes import encode_vectors, train_codebooks
from aulario.operators.joins import lookup_join
from aulario.sources.scratch import Snapshot, materialize
from aulario.sources.tables import DataFolder

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
FAMILIARITY_THRESHOLD = 0.25

# Documents whose id is a multiple of this value are used as search queries.
QUERY_SAMPLE_INTERVAL = 20

# Training mix settings: source weights (assigned round-robin), mix size as a multiple of the
# corpus size, and the maximum number of epochs per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table from the data folder."""
    return spark.read.parquet(DataFolder(spark, data_dir).location(name))


def fit_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Extend the toxicity lexicon using the labels in the training split."""
    labels = _training_labels(spark, data_dir, "toxic")
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def fitted_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the training split."""
    docs = read_table(spark, data_dir, "documents").filter(~_language_held_out())
    return train_language_model(docs, docs.select("doc_id", col("lang").alias("label")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        score_toxicity(docs, fit_toxicity_lexicon(spark, data_dir)), TOXICITY_THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(docs, fitted_language_model(spark, data_dir)).select(
        "doc_id", _language_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of token ids."""
    chunks = tokenize_and_chunk(docs, read_vocabulary())
    return pack_best_fit(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences using best-fit bin packing."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights fitted on all pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights_to_markup(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license text matches and their positions in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the corpus with every 20th document's full text, returning each top 10 by BM25."""
    docs = read_table(spark, data_dir, "documents")
    query_docs = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = Snapshot(build_index(docs), options=INDEX_OPTIONS)
    hits = search(
        index.rows, query_docs.select(col("doc_id").alias("query_id"), "text")
    )
    index.discard()
    return hits


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an 8-byte code and report the error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    encoded = encode_vectors(vectors, codebooks)
    codes = materialize(encoded.select("vec_id", "label", "code", "error"))
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    return lookup_join(
        codes, label_errors, ["label"], "inner", nulls_match=True, salted=True
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's most repeated run, with checksums of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("worst", most_repeated())
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "worst.*",
            expr("1000 * worst.length DIV worst.period").alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mix = mix_sources(docs, weights, budget_share=MIX_SHARE, max_epochs=MIX_EPOCHS)
    columns = ["doc_id", "size", "source_size", "target", "taken", "source", "copies"]
    return mix.by_document().select(columns)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _label_held_out() -> Column:
    return _fold_id(3) == 1


def _language_held_out() -> Column:
    return _fold_id(5) == 0


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_label_held_out())
    return labels.select("doc_id", col(column).alias("label"))


def _to_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", _label_held_out().alias("held_out"), "score", predicted
    )
