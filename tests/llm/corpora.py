"""Small test corpora. All texts, names and numbers in them are synthetic."""

import random
import re

from gapscope.functions.frames import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded   words\t",
    "naïve Ünïcode no-break 漢字 😀 end",
    "nul\x00byte \x1c sep",
    "x" * 5000,
]


def table(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    return create_literal_df(spark, list(rows), schema).repartition(partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample alphabetic words uniformly from a synthetic vocabulary."""
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return [
        word_id.translate(str.maketrans("0123456789", "aeioustnrl"))
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab_size: int = 5000
):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocab_size
        )
    return edited


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
