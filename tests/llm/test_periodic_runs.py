"""Tests that run detection matches a brute-force search over all periods, using synthetic texts."""

import hashlib
import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm import periodic_runs
from aulario.llm.periodic_runs import Run, RunRule, detect_runs, collapse_runs
from aulario.llm.queries import build_periodic_run_report
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, prose
from tests.plan_checks import get_physical_plan


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_all_runs(words, rule=RunRule()):
    """Find all maximal periodic runs by brute force, reporting each with its smallest period."""
    word_ids = {word: i for i, word in enumerate(words)}
    ids = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(len(words) // rule.min_repeats, 0, -1):
        matches = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        for start, end in (
            np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).tolist()
        ):
            if end - start + period >= max(rule.min_length, rule.min_repeats * period):
                periods[start, end - start + period] = period
    return sorted(
        (Run(*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def build_expected_report(doc_id, words):
    runs = find_all_runs(words)
    dropped = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    worst_run = max(
        runs, key=lambda run: Fraction(run.length, run.period), default=None
    )
    stats = (
        (*worst_run, 1000 * worst_run.length // worst_run.period)
        if worst_run
        else (None,) * 4
    )
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped),
    )
    return (
        doc_id,
        len(runs),
        *stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


def fibonacci_word(size):
    previous, current = "b", "a"
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def repeated_texts(strategy):
    return st.builds(
        lambda parts, repeats: "".join(parts) * repeats, strategy, st.integers(1, 7)
    )


nested_repeats = st.recursive(
    st.text("abc", max_size=9),
    lambda inner: repeated_texts(st.lists(inner, max_size=4)),
    max_leaves=8,
)
run_rules = st.builds(RunRule, st.integers(1, 50), st.integers(3, 5))


@given(text=nested_repeats, offset=st.integers(0, 9), rule=run_rules)
@settings(deadline=None, max_examples=400)
def test_nested_runs_match_brute_force(text, offset, rule):
    words = text[offset:3000]
    assert sorted(detect_runs(words, rule)) == sorted(find_all_runs(words, rule))


def test_detects_minimum_length_run_for_each_period_and_offset():
    rng = random.Random(0)
    for period, offset in itertools.product([*range(1, 35), 63, 64, 65], range(70)):
        pattern = [-1, *rng.choices([-2, -3], k=period - 1)]
        length = max(24, 3 * period)
        words = [*range(offset), *(pattern * 24)[:length], "end"]
        assert Run(offset, length, period) in detect_runs(words)
        assert period not in [run.period for run in detect_runs(words[:-2])]


ADVERSARIAL_TEXTS = {
    "one word": "a" * 6000,
    "fibonacci": fibonacci_word(6000),
    "growing stretches": "".join("a" * size + "b" for size in range(110)),
    "no cube": "".join("ab"[number.bit_count() % 2] for number in range(6000)),
}


@pytest.mark.parametrize("name", ADVERSARIAL_TEXTS)
def test_adversarial_texts_stay_within_n_log_n_comparisons(monkeypatch, name):
    text = ADVERSARIAL_TEXTS[name]
    steps = itertools.count()
    advance = periodic_runs._advance

    def advance_spy(*args):
        next(steps)
        return advance(*args)

    monkeypatch.setattr(periodic_runs, "_advance", advance_spy)
    assert sorted(detect_runs(text)) == sorted(find_all_runs(text))
    assert next(steps) <= 2 * len(text) * len(text).bit_length()


def test_yields_run_at_first_mismatch():
    infinite_stream = itertools.chain("xy" * 20, itertools.count())
    assert next(detect_runs(infinite_stream)) == Run(0, 40, 2)
    assert next(infinite_stream) == 1


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError):
        RunRule(min_repeats=2)


def test_collapsed_text_keeps_one_period(spark):
    docs = documents(
        spark, ["So\tit goes:\n" + "on and  " * 15 + "on. End"], "runs", "collapsed"
    )
    result = collapse_runs(docs)
    assert "Exchange" not in get_physical_plan(result)
    assert result.select("runs", "n_words", "collapsed").collect() == [
        ([(3, 30, 2)], 35, "So it goes: on and on. End")
    ]


def test_detects_long_and_trailing_runs_in_multi_chunk_text(spark):
    prefix, pattern = (
        " ".join(f"{name}{n}" for n in range(70_001)) for name in ("a", "verse")
    )
    docs = documents(spark, [f"{prefix}\n{f'{pattern} ' * 3}" + "la " * 24])
    assert collapse_runs(docs).select("runs", "collapsed").collect() == [
        ([(70_001, 210_003, 70_001), (280_004, 24, 1)], f"{prefix} {pattern} la")
    ]


def test_report_handles_edge_case_texts(spark):
    texts = dict(
        enumerate([None, "", " \t\r\n", "one", "la " * 23, "la\x0b" * 24, "é\xa0" * 30])
    )
    texts |= {
        10: "a " * 24 + "b " * 24,
        11: "a b " * 24 + "stop " + "c " * 24,
        12: ("x " * 30 + "y ") * 4,
        13: " ".join(fibonacci_word(700)),
        14: f"{prose(1, 9000)} {f'{prose(2, 2500)} ' * 4}{prose(3, 50)}",
        None: "Ha ha " * 12,
    }
    docs = documents(spark, texts, "runs", "worst", "start", "n_runs")
    expected = [
        build_expected_report(doc_id, split_words(text))
        for doc_id, text in texts.items()
    ]
    report = build_periodic_run_report(docs.union(docs))
    assert {dtype for _, dtype in report.dtypes[:-2]} == {"bigint"}
    assert_same_rows(report.collect(), expected * 2)
    assert build_periodic_run_report(docs.limit(0)).collect() == []
