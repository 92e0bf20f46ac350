"""Tests that each pipeline stage drops exactly the expected documents from a synthetic corpus."""

import corpus_pipeline
from aulario.sources.tables import create_literal_df
from tests.llm.made_up import prose, replace_random_words

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, score string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = create_literal_df(spark, rows_by_table.get(name, []), schema).coalesce(2)
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_stages_drop_expected_docs_and_pack_remainder(
    spark, tmp_path, monkeypatch, plain_ids
):
    question = prose(500, 15)
    languages = dict(enumerate(["south", "north"] * 15))
    clean = {n: prose(n, 80, language) for n, language in languages.items()}
    clean[30] = prose(30, 30_000)
    to_drop = {
        "language_id": {40: None, 41: "", 42: "12 345", 43: prose(43, 80, "east")},
        "toxicity": {50: prose(50, 40) + " you 1d10t, you m0ron"},
        "near_dedup": {60: clean[2], 61: replace_random_words(clean[4], 1, 1)},
        "decontamination": {70: f"{prose(70, 60)} {question}"},
    }
    texts = clean | {n: text for group in to_drop.values() for n, text in group.items()}
    rows = [(n, text, languages.get(n), "own") for n, text in texts.items()]
    null_labels = [(0, None, None)]
    write_tables(
        spark,
        tmp_path,
        documents=rows * 2,
        labels=null_labels,
        benchmark=[(1, question)],
    )

    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, data_dir):
            stage_inputs.append(set(docs.collect()))
            return stage(session, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, str(tmp_path))

    for (name, _), before, after in zip(stages, stage_inputs, stage_inputs[1:]):
        assert (
            after <= before
            and {row.doc_id for row in before - after} == to_drop[name].keys()
        )
    assert sorted(packed.groupBy("doc_id").sum("length").collect()) == [
        (n, len(plain_ids(text)) + 1) for n, text in clean.items()
    ]


def test_packed_sequences_contain_token_ids(spark, tmp_path, plain_ids):
    write_tables(
        spark, tmp_path, documents=[(1, "Two words", None, None), (2, None, None, None)]
    )
    stages = [("packing", corpus_pipeline.pack_tokens)]
    (sequence,) = corpus_pipeline.run(spark, str(tmp_path), stages).collect()
    assert list(memoryview(sequence.ids).cast("I")) == [*plain_ids("Two words"), 0, 0]


def test_deduplicates_conflicting_rows_deterministically(spark):
    rows = [(1, "text", "south", "b"), (1, "text", "south", "a")]
    for ordered_rows in (rows, rows[::-1]):
        docs = create_literal_df(spark, ordered_rows, SCHEMAS["documents"]).coalesce(1)
        assert corpus_pipeline.drop_copies(spark, docs, "").collect() == rows[1:]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_tables(spark, tmp_path)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and {"doc_id", "sequence_id", "offset"} < set(
        packed.columns
    )
