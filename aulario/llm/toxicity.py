"""Score toxicity by the total weight of lexicon terms in a text, relative to its length.

Texts and terms are normalized the same way to catch homoglyphs and digit substitutions. One
Aho-Corasick automaton finds all terms and exception phrases in a single pass, and terms inside
an exception phrase are ignored.
"""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aulario.llm.batches import annotate

# Cyrillic and Greek look-alikes and leetspeak digits, keyed by the Latin letter they replace.
HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "ВΒ8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "іІιΙıİ1",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Combining marks that remain after Unicode composition are decorative and get stripped.
COMBINING_MARKS = range(0x300, 0x370)

# Symbols substitute for letters only within a word; long runs are treated as decorative.
SYMBOL_SUBSTITUTIONS = {
    "@": (re.compile(r"@(?<=\w@)(?=\w)"), "a"),
    "!": (re.compile(r"!(?<=\w!)(?=\w)"), "i"),
    "$": (re.compile(r"\$(?<!\$\$\$)(?!\$\$)(?!(?<=\$\$)\$)"), "s"),
}

# Common abusive English terms with confidence weights. A trailing ``*`` marks a stem.
ENGLISH_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "cretin*": 0.9,
    "dickhead*": 1.0,
    "disgusting": 0.5,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "go to hell": 0.9,
    "idiot*": 0.9,
    "imbecile*": 0.9,
    "jackass*": 0.9,
    "kill yourself": 1.0,
    "loser*": 0.6,
    "moron*": 0.9,
    "motherfuck*": 1.0,
    "pathetic": 0.6,
    "piece of shit": 1.0,
    "scum": 0.9,
    "scumbag*": 1.0,
    "shut up": 0.5,
    "slut": 1.0,
    "stupid": 0.7,
    "whore": 1.0,
    "worthless": 0.6,
}

# Allowlist of harmless phrases that contain a commonly abusive word.
ENGLISH_EXCEPTIONS = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "loser bracket",
    "losers bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)

# Smoothing added to every word count so that a single hit cannot dominate a short text's score.
LENGTH_PRIOR = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the curve that maps hit density to a score.

    A term is a word, a phrase, or a stem ending in ``*``. Hit density is the total hit weight per
    hundred words. The score is a logistic curve with the given ``slope``, 0.5 at ``midpoint``.
    """

    terms: Mapping[str, float] = field(default_factory=lambda: dict(ENGLISH_TERMS))
    exceptions: Sequence[str] = ENGLISH_EXCEPTIONS
    midpoint: float = 0.8
    slope: float = 6.0


class CharFoldingTable(dict):
    """Lazily populated ``str.translate`` table for character folding."""

    def __init__(self) -> None:
        super().__init__(
            {ord(c): letter for letter, glyphs in HOMOGLYPHS.items() for c in glyphs}
        )

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        category = unicodedata.category(char)
        if category == "Cf" or code_point in COMBINING_MARKS:
            folded = ""
        elif char.lower() != char:
            folded = char.lower().translate(self)
        else:
            folded = char if category[0] in "LMN" else " "
        self[code_point] = folded
        return folded

    def words(self, text: str) -> list[str]:
        """Split text into normalized lowercase words. Keeps accents, as they distinguish words."""
        text = unicodedata.normalize("NFKC", text)
        for symbol, (pattern, letter) in SYMBOL_SUBSTITUTIONS.items():
            if symbol in text:
                text = pattern.sub(letter, text)
        return text.translate(self).split()


class Matcher:
    """Aho-Corasick matcher for a lexicon, compiled per task."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._folding = CharFoldingTable()
        self._automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in lexicon.terms]
        for phrase, term in entries + [(phrase, None) for phrase in lexicon.exceptions]:
            if normalized := " ".join(self._folding.words(phrase)):
                pattern = (
                    f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                )
                # "1" folds to "i" but may mean "l", so the automaton treats both letters as equal.
                key = pattern.replace("l", "i")
                self._automaton.add_word(
                    key, [*self._automaton.get(key, ()), (pattern, term)]
                )
        self._automaton.make_automaton()

    def hits(self, text: str) -> tuple[list[str], int]:
        """Return the matched terms in order (highest weight per position) and the word count."""
        words = self._folding.words(text)
        if not len(self._automaton):
            return [], len(words)
        padded = f" {' '.join(words)} "
        matches = []
        exception_mask = bytearray(len(padded))
        for last_index, entries in self._automaton.iter(padded.replace("l", "i")):
            for pattern, term in entries:
                start = last_index + 1 - len(pattern)
                length = len(pattern.rstrip())
                if ("l", "i") in zip(padded[start : last_index + 1], pattern):
                    continue
                if term is None:
                    exception_mask[start : start + length] = b"\1" * length
                else:
                    matches.append(
                        (start, self._lexicon.terms[term], term, start + length)
                    )
        best_terms = {
            pos: term
            for pos, _, term, end in sorted(matches)
            if 0 in exception_mask[pos:end]
        }
        return list(best_terms.values()), len(words)

    def score(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, Sequence[int], Sequence[list[str]]]:
        """Return the score, word count and matched terms of each text."""
        hits, word_counts = zip(*map(self.hits, texts.to_pylist()))
        weights = np.array([sum(map(self._lexicon.terms.get, terms)) for terms in hits])
        margin = (
            compute_hit_density(weights, np.array(word_counts)) - self._lexicon.midpoint
        )
        return (
            (weights > 0) * (1 + np.tanh(self._lexicon.slope * margin / 2)) / 2,
            word_counts,
            hits,
        )


def compute_hit_density(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return the hit weight per hundred words, smoothed by ``LENGTH_PRIOR``."""
    return 100 * weights / (word_counts + LENGTH_PRIOR)


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_words`` and ``toxic_terms``, computed over the full ``text``.

    Null texts, empty texts and texts without hits score 0. If several terms start at the same word,
    the highest-weighted one is used, with ties going to the last in sort order. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with the output names are
    overwritten. A very long text needs about 16 times its size in memory.
    """
    lexicon = lexicon or Lexicon()
    output_schema = "score double, n_words long, toxic_terms array<string>"
    return annotate(docs, lambda: Matcher(lexicon).score, output_schema)
