"""Helpers for generating synthetic test documents in artificial languages."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aulario.sources.tables import create_literal_df

SYLLABLES = {
    "north": "sk ang fj ul ør ke st ny vå gr".split(),
    "south": "ma ri lo ca ne zi bu te ía do".split(),
    "east": "ка ми ро шу не ль та ви жо пы".split(),
}


def prose(seed: int, words: int, language: str = "south") -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with unique placeholder words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list | dict, *conflicting_columns: str
) -> DataFrame:
    """Create documents keyed by list index or dict key, with extra columns to test name clashes."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    df = create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns({name: lit("in the way") for name in conflicting_columns})


def labels(spark: SparkSession, values: list, label_type: str = "int") -> DataFrame:
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    return create_literal_df(
        spark, enumerate(values), f"doc_id long, label {label_type}"
    ).coalesce(1)
