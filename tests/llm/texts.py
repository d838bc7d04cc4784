"""Helpers for small test corpora. All texts, toxic words, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta".split()
TOXIC_WORDS = ["snarfwit", "gromble", "zlotch"]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row spans entities terms text_key score threshold digest key rank size count set_id root "
    "unwanted_id component_id label item_id shard block length ids offset sequence_id a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def odd_documents() -> list[tuple]:
    """Return edge cases: nulls, blanks, ties, duplicate rows and IDs, unusual Unicode, long texts."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a",
        "A",
        "tie of words",
        "tie of words",
        "\0",
        "﻿é́",
    ]
    texts += [
        "😀 İstanbul ΟΔΟΣ 表格 it's <|endoftext|> <s>",
        "x" * 20_000,
        generate_text(0, 12_000),
    ]
    rows = [(n - 3, text) for n, text in enumerate(texts)]
    return rows + [
        rows[5],
        (20, "one text"),
        (20, "another text"),
        (None, "no id"),
        (None, None),
    ]


def make_text_df(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        id_column: pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
