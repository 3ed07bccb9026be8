"""Synthetic documents and reference implementations of logic shared by several operators."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "size",
    "rank",
    "group",
    "root",
    "fingerprint",
    "copies",
    "row_hash",
    "votes",
    "n_words",
    "KEPT",
    "secrets",
    "host",
    "shape",
    "offset",
    "is_piece",
    "_range",
    "_salt",
    "a.b",
)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = [
        "ber",
        "ta",
        "mon",
        "lié",
        "ru",
        "sen",
        "ko",
        "dal",
        "wi",
        "pra",
        "ñe",
        "gos",
    ]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(
                ["the", "of", "and", "to", "a", "in", "is", "on", "it", "as"]
            )
        stem = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        return stem + rng.choice(["", "", "", "", "", "", "", "", ",", ".", ".\n"])

    return " ".join(generate_word() for _ in range(num_words))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, long and special-character texts with edge-case IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "one"),
        (5, "Two  WORDS"),
        (
            6,
            "ÉCOLE naïve\u00a0b \u2003 漢字 😀😀 nul\x00byte \x1c \x85 it's a,b.c <|endoftext|> x",
        ),
        (7, generate_prose(7, 60_000)),
        (8, "x" * 20_000),
        (9, "echo " * 3000),
        (10, generate_prose(10, 120)),
        (10, generate_prose(10, 120)),
        (10, generate_prose(11, 90)),
        (None, generate_prose(12, 80)),
        (None, None),
        (-(2**63), generate_prose(13, 70)),
        (2**63 - 2, generate_prose(13, 70)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: F.lit("extra") for name in CLASHING_NAMES}
    return df.withColumns({**extra_cols, "tags": F.create_map(F.lit("k"), F.lit(1))})


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest Spark partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
