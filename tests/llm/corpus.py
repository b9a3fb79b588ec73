"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from tidetable.session import create_local_dataframe

LONG_TEXT = " ".join(f"w{i * 7919 % 30011}" for i in range(60_000))
_PASSAGE = " ".join(f"passage{i}" for i in range(40))

# Covers nulls, empty and very long texts, non-Latin scripts, duplicate ids and duplicate rows.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ONE\n\none\n"),
    (
        6,
        "Ärger ärger İstanbul ΟΔΟΣ 日本語のテキスト 🙂🙂 é \x00nul\x00 a b c \x1f\x85",
    ),
    (7, LONG_TEXT),
    (8, "x" * 5_000),
    (9, _PASSAGE),
    (9, _PASSAGE),
    (9, "another text under the same id"),
    (None, f"{_PASSAGE} without an id"),
    (None, None),
    (None, "only ever without an id"),
    (-(2**63), "the least id there is"),
    (2**63 - 1, "THE LEAST ID THERE IS"),
]


def documents(spark, rows: Iterable[tuple], partitions: int = 3):
    """Create a DataFrame of ``(doc_id, text)`` rows with the given number of partitions."""
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)


def add_placeholder_columns(df, *names: str):
    """Add the named columns, each set to the string literal ``own``."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in names))


def sample_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    """Sample words from a skewed, Zipf-like distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], edits: int, vocab_size: int = 5_000
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randrange(2)] = sample_words(
            rng, rng.randrange(2), vocab_size
        )
    return words


def generate_near_duplicates(
    seed: int, count: int, lengths: list[int], edits: int, vocab_size: int = 5_000
):
    """Return shuffled texts, most of them copies of another text with up to ``edits`` edits."""
    rng, texts = random.Random(seed), []
    while len(texts) < count:
        if texts and rng.random() < 0.85:
            texts.append(
                apply_random_edits(
                    rng, rng.choice(texts), rng.randrange(edits + 1), vocab_size
                )
            )
        else:
            texts.append(sample_words(rng, rng.choice(lengths), vocab_size))
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]
