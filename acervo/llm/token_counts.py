"""Cached token counting, to avoid re-encoding a text with the same tokenizer."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.llm.corpus import (
    map_text_batches,
    stage_with_shuffle_cleanup,
    select_text_columns,
)
from acervo.llm.tokenizer import Tokenizer
from acervo.operators.relational import skew_safe_join
from acervo.storage.folder import Folder

_COUNTS_SCHEMA = "digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenCounts:
    """`doc_id, n_bytes, n_tokens` for each input row, and the number of distinct texts encoded."""

    rows: DataFrame
    n_encoded: int


class CountCache:
    """Token counts keyed by content digest, stored as Parquet partitioned by tokenizer digest."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def read(self, tokenizer: Tokenizer) -> DataFrame:
        """Read the cached counts for `tokenizer`. Concurrent runs may have written duplicates."""
        if not self._folder.exists(self._partition(tokenizer)):
            return self._spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        return self._spark.read.schema(_COUNTS_SCHEMA).parquet(self._path(tokenizer))

    def append(self, tokenizer: Tokenizer, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self._path(tokenizer))

    def _path(self, tokenizer: Tokenizer) -> str:
        return f"{self._folder.path}/{self._partition(tokenizer)}"

    @staticmethod
    def _partition(tokenizer: Tokenizer) -> str:
        return f"tokenizer={tokenizer.digest}"


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache: CountCache,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> TokenCounts:
    """Count the UTF-8 bytes and tokens in the full text of each document.

    Texts are normalised and joined to the cache on their SHA-256 digest. One copy of each uncached
    text is encoded and its count appended to the cache. With few cache misses no text is shuffled,
    and with none the texts are scanned only once.

    Null text is treated as empty (zero tokens), and invalid UTF-8 is repaired. Other preprocessing
    could change the counts, so it is left to the caller via `normalise`. The output has one row per
    input row, including duplicates and rows with a null `doc_id`.
    """
    text = normalise(F.col("text"))
    texts = select_text_columns(documents).select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = stage_with_shuffle_cleanup(
        texts.select("doc_id", "digest", n_bytes), "digests"
    ).rows
    distinct_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    cache_misses = stage_with_shuffle_cleanup(
        distinct_digests.join(cache.read(tokenizer), "digest", "left_anti"), "misses"
    )
    if cache_misses.count:
        cache.append(
            tokenizer,
            _encode_and_count(
                _select_uncached_texts(texts, cache_misses.rows), tokenizer
            ),
        )
    cache_misses.release()
    counts = (
        cache.read(tokenizer).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return TokenCounts(
        skew_safe_join(digests, counts, "digest").drop("digest"), cache_misses.count
    )


def _select_uncached_texts(texts: DataFrame, cache_misses: DataFrame) -> DataFrame:
    """Select one row per cache miss. Joining on `doc_id` too avoids skew from duplicate texts."""
    cache_misses = cache_misses.withColumnRenamed("digest", "missing")
    join_condition = F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("digest") == F.col("missing")
    )
    return texts.join(cache_misses, join_condition, "left_semi")


def _encode_and_count(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        return {
            "digest": batch["digest"],
            "n_tokens": tokenizer.encode(batch["text"])[1],
        }

    return map_text_batches(
        texts, count_batch, _COUNTS_SCHEMA, uses=tokenizer.digest
    ).distinct()
