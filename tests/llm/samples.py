"""Builders for small test inputs. All text is synthetic."""

import random

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, which may collide with input columns.
CONFLICTING_COLUMNS = "row count size columns block start anchor text_key passed found document piece rank"


def generate_text(seed, num_words, vocab_size=3000):
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}é" for _ in range(num_words))


def edited(text, step, seed=0):
    """Return the text with one word in every `step` replaced."""
    words = text.split()
    offset = random.Random(seed).randrange(step)
    words[offset::step] = [f"edit{seed}x{i}" for i in range(offset, len(words), step)]
    return " ".join(words)


def documents(spark, texts, num_partitions=3):
    """Build a DataFrame from a dict or (doc_id, text) pairs, adding CONFLICTING_COLUMNS."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS.split()]
    return df.repartition(num_partitions).selectExpr("*", *extra_columns)


def assert_extra_columns_preserved(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS.split()} == {
        "extra"
    }
