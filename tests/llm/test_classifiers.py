"""Tests for the language and quality classifiers. The low-quality texts are synthetic."""

import random
import re
import string
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import avg

from aulario.llm import language, quality, queries
from aulario.llm.language import identify_language, train_language_model
from aulario.llm.quality import score_quality, train_quality_model
from aulario.llm.training import sample_labelled_docs
from aulario.llm.words import GOLDEN_RATIO, splitmix64_mix
from tests.llm.made_up import SYLLABLES, documents, labels, prose


def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    docs = documents(spark, ["text"] * 1006)
    labels_df = labels(spark, [0] * 1000 + [1] * 5 + [None])
    sample, repartitioned_sample = (
        sorted(sample_labelled_docs(docs, df, 40).collect())
        for df in (labels_df, labels_df.repartition(5))
    )
    assert sample == repartitioned_sample and 20 < len(sample) <= 40
    assert sum(row.label for row in sample) == 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_model = language._init_model(["a", "b", "c"], rng)
    model = language.LanguageModel(
        initial_model.languages, *(p.astype(float) for p in initial_model.parameters())
    )
    windows = rng.integers(256, size=(4, language.WINDOW))
    targets = np.array([0, 1, 2, 0])

    def compute_loss():
        return -np.log(model.probabilities(windows)[range(4), targets]).mean()

    for param, gradient in zip(model.parameters(), model.gradients(windows, targets)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            param.flat[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )


def test_language_model_matches_loop_based_reference():
    model = language._init_model(["a", "b", "c"], np.random.default_rng(2))
    model.filter_bias -= 0.5
    texts = ["X", prose(1, 70, "east"), "y" * 95, "z" * 96, prose(2, 40).upper()]
    filters = model.filters.reshape(
        language.MAX_FILTER_WIDTH, language.EMBEDDING_SIZE, -1
    )
    for text, lang_pred, score in zip(texts, *model.predict(pa.array(texts))[:2]):
        data, mean_probs = f" {text.lower()}".encode(), 0
        padded = data + bytes(language.WINDOW)
        for start in range(0, len(data), language.STRIDE):
            responses = [
                sum(
                    model.embedding[byte] @ weights
                    for byte, weights in zip(padded[offset:], filters)
                )
                for offset in range(start, start + language.STRIDE)
            ]
            hidden = (np.max(responses, axis=0) + model.filter_bias).clip(0)
            exp_logits = np.exp(hidden @ model.output + model.output_bias)
            mean_probs += (
                exp_logits
                / exp_logits.sum()
                * len(data[start : start + language.STRIDE])
                / len(data)
            )
        assert (lang_pred, score) == (
            "abc"[mean_probs.argmax()],
            pytest.approx(mean_probs.max(), rel=1e-5),
        )


def test_tie_resolves_to_first_language():
    model = language._init_model(["a", "b"], np.random.default_rng(2))
    model.output *= 0
    assert [values[0] for values in model.predict(pa.array(["text"]))[:2]] == ["a", 0.5]


def test_training_uses_every_window_of_sampled_text(spark, monkeypatch):
    seen_prefixes = set()
    original_gradients = language.LanguageModel.gradients

    def gradients_spy(model, windows, targets):
        seen_prefixes.update(
            bytes(window[: language.MAX_FILTER_WIDTH]) for window in windows
        )
        return original_gradients(model, windows, targets)

    monkeypatch.setattr(language.LanguageModel, "gradients", gradients_spy)
    text = "".join(f"w{i:03}".ljust(language.STRIDE) for i in range(500))
    train_language_model(
        documents(spark, [text, "x"]), labels(spark, "ab", "string"), steps=1
    )
    assert seen_prefixes >= {b" w%03d" % i for i in range(500)}


def test_unseen_scripts_and_random_letters_are_below_familiarity_threshold(
    spark, sample_dir
):
    model = queries.fitted_language_model(spark, sample_dir)
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + "    ", k=400))
    unfamiliar_texts = pa.array(
        ["هذه جملة قصيرة باللغة العربية", "这是一个简短的中文句子", noise]
    )
    assert model.predict(unfamiliar_texts)[2].max() < queries.FAMILIARITY_THRESHOLD
    high_quality_df = queries.read_table(spark, sample_dir, "labels").where(
        "quality = 1"
    )
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .join(high_quality_df, "doc_id")
        .toArrow()
    )
    assert (
        model.predict(docs["text"].combine_chunks())[2].min()
        >= queries.FAMILIARITY_THRESHOLD
    )


def compute_reference_buckets(text):
    """Compute the hash bucket of each word and its character n-grams using plain loops."""
    words, hashes = re.findall(r"[^\0- ]+", text), []
    for i, word in enumerate(words):
        token = (
            quality.REPEAT_MARKER.decode() if word in words[max(i - 2, 0) : i] else word
        )
        hashes.append(xxhash.xxh3_64_intdigest(token.encode()))
        for size in quality.NGRAM_SIZES:
            for start in range(len(token) + 3 - size):
                hashes.append(0)
                for char in f" {token} "[start : start + size]:
                    hashes[-1] = (hashes[-1] + ord(char)) * int(GOLDEN_RATIO) % 2**64
    return (splitmix64_mix(np.array(hashes, np.uint64)) % quality.BUCKETS).astype(int)


@pytest.fixture(scope="module")
def random_quality_model():
    shape = quality.BUCKETS, quality.VECTOR_SIZE
    vectors = np.random.default_rng(0).normal(size=shape).astype(np.float32)
    return quality.QualityModel(vectors, vectors[:2].T, np.zeros(2))


@pytest.mark.parametrize(("stretch", "letters"), [(2**20, 2**16), (1, 1), (17, 7)])
def test_embedding_is_mean_of_feature_vectors(
    monkeypatch, random_quality_model, stretch, letters
):
    monkeypatch.setattr(quality, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(quality, "LETTERS_AT_ONCE", letters)
    texts = [
        "a",
        " " * 40 + "go go\tgo on go\n\nÈ 😀" + " " * 40,
        "x" * 50,
        prose(1, 200, "east"),
    ]
    embeddings, feature_counts = random_quality_model.embed(pa.array(texts))
    training_features = quality._feature_frequencies(pa.array(texts))
    for text, embedding, count, (buckets, freqs) in zip(
        texts, embeddings, feature_counts, training_features, strict=True
    ):
        vectors = random_quality_model.vectors[compute_reference_buckets(text)]
        assert count == len(vectors)
        assert embedding == pytest.approx(vectors.mean(axis=0), abs=1e-5)
        assert embedding == pytest.approx(
            freqs @ random_quality_model.vectors[buckets], abs=1e-5
        )


def test_scoring_20_mb_text_uses_bounded_memory(random_quality_model):
    text = pa.array([f"{prose(1, 150_000)} " * 23])
    tracemalloc.start()
    random_quality_model.score(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert text.nbytes > 20e6 and peak < 100e6


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    langs = list(SYLLABLES) * 10
    train_df = documents(
        spark, [prose(n, 60, lang) for n, lang in enumerate(langs)] + [None, "x"]
    )
    model = train_language_model(
        train_df, labels(spark, [*langs, "none", None], "string"), steps=150
    )
    mostly_east = prose(1, 300, "north") + " " + prose(2, 50_000, "east")
    texts = [prose(99, 12, lang).upper() for lang in SYLLABLES] + [
        mostly_east,
        None,
        "",
        "1 + 2 €",
    ]
    docs = documents(spark, texts, "score", "lang_pred")
    rows = identify_language(docs.union(docs), model).orderBy("doc_id").collect()
    assert rows[::2] == rows[1::2]
    assert [row.lang_pred for row in rows[::2]] == [
        *SYLLABLES,
        "east",
        "und",
        "und",
        "und",
    ]
    assert all(0.8 < row.score <= 1 for row in rows[:8]) and {
        row.score for row in rows[8:]
    } == {0}
    assert identify_language(docs.limit(0), model).collect() == []


def test_scores_quality_of_unseen_and_edge_case_texts(spark):
    def make_junk_text(seed, num_words):
        variants = [
            " ".join([f"word{seed}"] * num_words),
            prose(seed, num_words).replace(" ", "### "),
        ]
        return variants[seed % 2]

    train_df = documents(
        spark,
        [make_text(n, 50) for n in range(30) for make_text in (make_junk_text, prose)]
        + [None],
    )
    model = train_quality_model(train_df, labels(spark, [0, 1] * 30 + [1]), steps=3000)
    texts = [
        prose(77, 40),
        make_junk_text(78, 40),
        prose(1, 200) + make_junk_text(79, 50_000),
        None,
        "",
        " \n",
    ]
    docs = documents(spark, texts, "score")
    scored_df = score_quality(docs.union(docs), model).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert scores[::2] == scores[1::2]
    assert scores[0] > 0.9 and 0 < max(scores[2:6]) < 0.1 and set(scores[6:]) == {0}
    assert score_quality(docs.limit(0), model).collect() == []
    assert model.score(pa.array(texts[:1]))[0][0] == pytest.approx(scores[0])


def test_empty_training_set_gives_neutral_predictions(spark):
    docs = documents(spark, ["some words"])
    empty_df = documents(spark, [])
    assert (
        score_quality(docs, train_quality_model(empty_df, labels(spark, [])))
        .first()
        .score
        == 0.5
    )
    model = train_language_model(empty_df, labels(spark, [], "string"))
    assert identify_language(docs, model).first()[2:] == ("und", 0, 0)


@pytest.mark.parametrize(
    ("query", "trainer", "folds", "held_out"),
    [
        (queries.toxicity_scores, "learn_lexicon", 3, 1),
        (queries.quality_scores, "train_quality_model", 3, 1),
        (queries.document_languages, "train_language_model", 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, monkeypatch, query, trainer, folds, held_out
):
    def raise_with_training_folds(_docs, labels_df):
        raise LookupError(
            {zlib.crc32(b"%d" % row.doc_id) % folds for row in labels_df.collect()}
        )

    monkeypatch.setattr(queries, trainer, raise_with_training_folds)
    with pytest.raises(LookupError) as exc_info:
        query(spark, sample_dir)
    assert exc_info.value.args[0] == set(range(folds)) - {held_out}


def test_language_accuracy_on_held_out_sample(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    eval_pdf = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    assert len(eval_pdf) > 100 and (eval_pdf.lang == eval_pdf.lang_pred).mean() >= 0.98


def test_quality_acceptance_rates_on_held_out_sample(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).where("held_out")
    eval_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(eval_df.groupBy("quality").agg(avg("predicted")).collect())
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1
