"""Small test corpora with edge cases. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The operators' internal column names. Every test table includes them with dummy values to expose name collisions.
CONFLICTING_COLUMN_NAMES = "body checksum n spans kept size copies original digest root host path wrapper item_id lot weight".split()
MAX_ID = 2**63 - 1


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a DataFrame from the rows, adding dummy columns that collide with internal column names."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words. With the default vocabulary size, texts with different seeds share no passage."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "bdkprsaeio")
    return " ".join(
        "v" + str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty and long texts, null and extreme ids, duplicates and an id with two texts. Ids avoid 0-999."""
    shared_text = random_text(1, 60)
    long_text = random_text(2, 30_000)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (1003, "one"),
        (1004, "ONE"),
        (-5, shared_text),
        (MAX_ID, shared_text),
        (MAX_ID - 1, shared_text.replace(" ", "\t\n")),
        (None, shared_text),
        (None, shared_text),
        (None, None),
        (1005, f"é\u00a0ß 🎬 \x00 {shared_text} 終"),
        (1006, long_text),
        (1007, f"{random_text(3, 9)} {long_text[-3000:]}"),
        (1008, random_text(4, 50)),
        (1008, random_text(4, 50)),
        (1009, random_text(5, 40)),
        (1009, f"{random_text(6, 5)} {random_text(4, 50)}"),
    ]
