"""A text encoder trained on question-answer pairs to embed questions close to their answers.

A text embedding is the sum of its word vectors, which come from the leading eigenvectors of the
covariance between question words and answer words. That matrix is never materialized: subspace
iteration (Halko, Martinsson and Tropp, SIAM Review 2011) needs only its product with a
tall-and-skinny matrix, which takes one pass over the pairs.

These components capture broad topics. To distinguish rare issues, each word also gets a random
vector, weighted by how often the word co-occurs in a question and its answer.

Feature hashing maps words to a fixed number of buckets, covering all words without a vocabulary.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder, hash_tokens
from acervo.matrices import to_matrix, to_vectors, normalize_rows
from acervo.operators.array_sums import sum_arrays
from acervo.storage.scratch import StagedTable, stage
from acervo.storage.table import Table

WORD_BUCKETS = 1 << 16
COOCCURRENCE_SMOOTHING = 3
POWER_ITERATIONS = 4
OVERSAMPLING = 3
# Weight of within-text co-occurrence relative to question-answer co-occurrence.
SAME_TEXT_WEIGHT = 0.25
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class CorpusEncoder(Encoder):
    """Bag-of-words encoder. `word_vectors` has one row per hash bucket."""

    word_vectors: np.ndarray = field(compare=False, repr=False)
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def width(self) -> int:
        return self.word_vectors.shape[1]

    def encode(self, texts: Sequence[str], max_tokens: int | None = None) -> np.ndarray:
        embeddings = np.zeros((len(texts), self.width))
        for row, text in enumerate(texts):
            buckets = _hash_to_buckets(text, len(self.word_vectors), max_tokens)
            embeddings[row] = self.word_vectors[buckets].sum(axis=0)
        return normalize_rows(embeddings)

    @classmethod
    def fit(
        cls, pairs_df: DataFrame, width: int, n_buckets: int = WORD_BUCKETS
    ) -> "CorpusEncoder":
        """Fit the encoder on materialized `question, answer` rows."""
        staged = _stage_hashed_pairs(pairs_df, n_buckets)
        n_pairs, n_shared = _count_buckets(staged.rows, n_buckets)
        idf = np.log((staged.count + 1) / np.maximum(n_pairs, 1))
        # Use the co-occurrence rate of words seen in only one pair as the prior for unseen words.
        prior = n_shared[n_pairs == 1].sum() / max((n_pairs == 1).sum(), 1)
        cooccurrence_rate = (n_shared + COOCCURRENCE_SMOOTHING * prior) / (
            n_pairs + COOCCURRENCE_SMOOTHING
        )
        random_vectors = normalize_rows(
            np.random.default_rng(0).standard_normal((n_buckets, width))
        )
        word_vectors = random_vectors * cooccurrence_rate[:, None]
        active_buckets = np.flatnonzero(n_pairs)
        if len(active_buckets):
            components = _compute_principal_components(
                staged.rows, active_buckets, idf, width
            )
            word_vectors[active_buckets, : components.shape[1]] += components
        staged.release()
        return cls((word_vectors * idf[:, None]).astype(np.float32))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CorpusEncoder":
        arrow_table = Table(spark, path).read().toArrow().sort_by("bucket")
        return cls(to_matrix(arrow_table["vector"], np.float32))

    def save(self, spark: SparkSession, path: str) -> None:
        vectors = to_vectors(self.word_vectors)
        columns = {"bucket": np.arange(len(vectors)), "vector": vectors}
        Table(spark, path).replace(spark.createDataFrame(pa.table(columns)).coalesce(1))


def _hash_to_buckets(
    text: str, n_buckets: int, max_tokens: int | None = None
) -> np.ndarray:
    return np.unique(hash_tokens(text)[:max_tokens] % n_buckets).astype(np.int32)


def _stage_hashed_pairs(pairs_df: DataFrame, n_buckets: int) -> StagedTable:
    @F.arrow_udf("array<int>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_to_buckets(text.as_py(), n_buckets) for text in texts],
            pa.list_(pa.int32()),
        )

    hashed_cols = (hash_texts(name).alias(name) for name in ("question", "answer"))
    return stage(pairs_df.select(*hashed_cols), "word-buckets")


def _count_buckets(hashed_df: DataFrame, n_buckets: int) -> np.ndarray:
    """Count, per bucket, the pairs that contain it in either text and in both texts."""
    exploded_df = hashed_df.select(
        F.array_intersect("question", "answer").alias("shared"),
        F.array_union("question", "answer").alias("buckets"),
    ).select("shared", F.explode("buckets").alias("bucket"))
    is_shared = F.array_contains("shared", F.col("bucket"))
    counts_table = (
        exploded_df.groupBy("bucket").agg(F.count("*"), F.count_if(is_shared)).toArrow()
    )
    buckets, *columns = (column.to_numpy() for column in counts_table.columns)
    counts = np.zeros((2, n_buckets))
    counts[:, buckets] = columns
    return counts


def _compute_principal_components(
    hashed_df: DataFrame, active_buckets: np.ndarray, idf: np.ndarray, width: int
) -> np.ndarray:
    """Compute the leading eigenvectors by subspace iteration, with one row per active bucket."""
    product = np.random.default_rng(0).standard_normal(
        (len(active_buckets), OVERSAMPLING * width)
    )
    for _ in range(POWER_ITERATIONS):
        basis, _ = np.linalg.qr(product)
        product = _multiply_by_covariance(hashed_df, active_buckets, idf, basis)
    _, rotation = np.linalg.eigh(basis.T @ product)
    return basis @ rotation[:, ::-1][:, :width]


def _multiply_by_covariance(
    hashed_df: DataFrame, active_buckets: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    basis_bc = hashed_df.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            buckets = np.unique(
                np.concatenate([col.flatten() for col in block.columns])
            )
            questions, answers = (
                _build_tfidf_matrix(col, buckets, idf) for col in block.columns
            )
            rows = np.searchsorted(active_buckets, buckets)
            question_proj = questions @ basis_bc.value[rows]
            answer_proj = answers @ basis_bc.value[rows]
            acc[rows] += questions.T @ (answer_proj + SAME_TEXT_WEIGHT * question_proj)
            acc[rows] += answers.T @ (question_proj + SAME_TEXT_WEIGHT * answer_proj)

    product = sum_arrays(hashed_df, basis.shape, add_batch)
    basis_bc.unpersist()
    return product


def _build_tfidf_matrix(
    word_ids: pa.ListArray, buckets: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Build a TF-IDF matrix with an L2-normalized row per text and a column per given bucket."""
    ids = np.asarray(word_ids.flatten())
    rows = np.repeat(np.arange(len(word_ids)), word_ids.value_lengths())
    tfidf = np.zeros((len(word_ids), len(buckets)), np.float32)
    tfidf[rows, np.searchsorted(buckets, ids)] = idf[ids]
    return normalize_rows(tfidf)
