"""Tests for toxicity lexicon matching and learning. The insults are synthetic and target no one."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from aulario.llm import queries
from aulario.llm.toxic_terms import learn_lexicon
from aulario.llm.toxicity import CharFoldingTable, Lexicon, Matcher, score_toxicity
from tests.llm.made_up import documents, labels, prose, replace_random_words

LEXICON = Lexicon({"idiot*": 1, "loser": 0.5, "stupid": 1, "shut up": 0.5, "shut": 0.1})


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("IDIOTS, idiot idiot!", ["idiot*"] * 3),
        ("1d10t l0s3r 1oser $tup!d", ["idiot*", "loser", "loser", "stupid"]),
        (
            "\N{CYRILLIC SMALL LETTER DZE}tu\N{GREEK SMALL LETTER RHO}id ｌｏｓｅｒ",
            ["stupid", "loser"],
        ),
        ("lo\N{ZERO WIDTH SPACE}ser loser$$$ LOSER!!", ["loser"] * 3),
        ("shut\n up, shut the door", ["shut up", "shut"]),
        ("closer to the losers", []),
        ("An idiot-proof plan. Keep it simple, stupid! You idiot", ["idiot*"]),
        ("", []),
    ],
)
def test_matcher_applies_char_folding_and_exceptions(text, hits):
    assert Matcher(LEXICON).hits(text)[0] == hits


def find_reference_hits(text, lexicon):
    """Return the expected hits by matching a regex for each phrase at the start of every word."""
    padded_text = f" {' '.join(CharFoldingTable().words(text))} "

    def find_spans(phrase):
        body = " ".join(CharFoldingTable().words(phrase)).replace("l", "[li]")
        pattern = f"(?=( {body}){'' if phrase.endswith('*') else ' '})"
        return [range(*match.span(1)) for match in re.finditer(pattern, padded_text)]

    excluded = {
        i for phrase in lexicon.exceptions for span in find_spans(phrase) for i in span
    }
    matches = [
        (span.start, weight, term)
        for term, weight in lexicon.terms.items()
        for span in find_spans(term)
        if not excluded.issuperset(span)
    ]
    return list({start: term for start, _, term in sorted(matches)}.values())


phrases = st.from_regex(r"[ali]{1,3}( [ali]{1,2})?\*?", fullmatch=True)


@given(
    text=st.text("aAl1i4 ,", max_size=60),
    terms=st.dictionaries(phrases, st.sampled_from([0.5, 1.0]), max_size=8),
    exceptions=st.lists(phrases, max_size=2),
)
@settings(deadline=None, max_examples=300)
def test_automaton_matches_regex_reference(text, terms, exceptions):
    lexicon = Lexicon(terms, exceptions)
    assert Matcher(lexicon).hits(text)[0] == find_reference_hits(text, lexicon)


def test_digit_one_matches_letter_l_in_multiple_positions():
    matcher = Matcher(Lexicon({"lilly lolly": 1.0}))
    assert matcher.hits("1i11y 1o11y, but not lllly lolly")[0] == ["lilly lolly"]


def test_empty_lexicon_returns_no_hits():
    assert Matcher(Lexicon({"*": 1.0}, ())).hits("any idiot") == ([], 2)


def test_scores_decrease_with_length_and_are_zero_without_words(spark):
    insult = " you stupid idiot"
    long_and_toxic = prose(1, 20_000) + insult * 400
    texts = [insult, prose(1, 5000) + insult, long_and_toxic, None, "", "?!", insult]
    docs = documents(spark, texts, "score", "n_words", "_0", "a.b")
    rows = score_toxicity(docs, LEXICON).orderBy("doc_id").collect()
    assert [row.score >= 0.7 for row in rows] == [
        True,
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert [row.score for row in rows[3:6]] == [0, 0, 0] and rows[1].score > 0
    assert (rows[0].n_words, rows[0]["_0"], rows[0]["a.b"]) == (
        3,
        "in the way",
        "in the way",
    )
    assert score_toxicity(docs.limit(0)).collect() == []


def test_learns_stem_and_ignores_words_from_duplicated_text(spark):
    clean = [prose(n, 80) for n in range(150)]
    toxic = [
        f"{prose(200 + n, 80)} grolk{'abcde'[n % 5]} grolk{'fghi'[n % 4]}"
        for n in range(30)
    ]
    duplicated_text = prose(300, 60, "north") + " grolka grolkb"
    toxic += [replace_random_words(duplicated_text, n, 0) for n in range(15)]
    docs = documents(spark, clean + toxic + [None])
    lexicon = learn_lexicon(
        docs.union(docs), labels(spark, [0] * 150 + [1] * 45 + [None])
    )
    assert lexicon.terms.keys() - Lexicon().terms.keys() == {"grolk*"}
    unseen = documents(
        spark, [prose(400, 60) + " GR0LKzz grolkyy", prose(300, 60, "north")]
    )
    assert [row.score >= 0.7 for row in score_toxicity(unseen, lexicon).collect()] == [
        True,
        False,
    ]


@pytest.mark.parametrize("changes", [0, 3], ids=["copies", "near copies"])
def test_duplicates_of_long_toxic_text_do_not_displace_terms(spark, changes):
    clean = [prose(n, 400) for n in range(150)]
    toxic = [f"{prose(200 + n, 80)} grolk grolk" for n in range(10)]
    duplicated_text = prose(300, 8000, "north") + " idiot" * 150
    toxic += [replace_random_words(duplicated_text, n, changes) for n in range(100)]
    docs = documents(spark, clean + toxic)
    labels_df = labels(spark, [0] * 150 + [1] * 110)
    lexicon = learn_lexicon(docs, labels_df)
    assert "grolk" in lexicon.terms
    unseen = pa.array([prose(400, 60) + " grolk grolk", prose(401, 60)])
    assert list(Matcher(lexicon).score(unseen)[0] >= 0.7) == [True, False]


def test_benign_words_do_not_count_toward_max_terms(spark):
    clean = [prose(n, 200) for n in range(150)]
    quoted = prose(300, 100, "north")
    toxic = [f"{prose(200 + n, 80)} {quoted * (n < 15)} grolk" for n in range(40)]
    toxic += [f"{prose(250 + n, 80)} vrunt" for n in range(8)]
    docs = documents(spark, clean + toxic)
    labels_df = labels(spark, [0] * 150 + [1] * 48)
    lexicon = learn_lexicon(docs, labels_df, max_terms=20)
    assert lexicon.terms.keys() - Lexicon().terms.keys() == {"grolk", "vrunt"}


def test_calibration_on_bounded_sample_matches_full_label_distribution(spark):
    clean = [prose(n, 80) + " scum" * (n % 40 == 0) for n in range(1600)]
    toxic = [prose(2000 + n, 80) + " scum" * (1 + n % 2) for n in range(80)]
    docs = documents(spark, clean + toxic)
    labels_df = labels(spark, [0] * 1600 + [1] * 80)
    lexicon = learn_lexicon(
        docs, labels_df, Lexicon({"scum": 1.0}), max_rows=800, max_terms=1
    )
    assert lexicon.terms == {"scum": 1.0}
    # Of the texts with one hit, 50% are toxic in the full dataset, versus 80% in the sample.
    one_hit_score, two_hit_score = Matcher(lexicon).score(pa.array(toxic[:2]))[0]
    assert one_hit_score == pytest.approx(0.5, abs=0.15) and two_hit_score > 0.9


@pytest.mark.parametrize("values", [[], [1, 1], [None, 7]])
def test_returns_default_lexicon_without_both_label_classes(spark, values):
    assert (
        learn_lexicon(documents(spark, ["one", None]), labels(spark, values))
        == Lexicon()
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    assert scores.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out = scores.filter("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
