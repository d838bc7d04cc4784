"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables,
and processes the full output of the previous stage. All but the last preserve the columns of
`docs`. Empty input produces empty output; see the operators' docstrings for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.llm import decontamination, jaccard_join, packing, pii, toxicity
from acervo.llm.corpus import stage_with_shuffle_cleanup
from acervo.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from acervo.llm.tokenizer import Tokenizer
from acervo.session import prepare


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop any above their language's toxicity threshold."""
    return toxicity.remove_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each cluster.

    Documents are linked at 80% Jaccard similarity on five-word shingles. All empty texts are kept.
    """
    prepare(spark)
    return jaccard_join.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute `n_chars` if present.

    Only documents that contain an entity are modified, even if it appears in no other document.
    """
    prepare(spark)
    masked = pii.sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs and position in a training sequence."""
    tokenizer = Tokenizer.load(prepare(spark), PACKING_TOKENIZER)
    chunks = packing.tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT)
    return packing.pack(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for name, apply_stage in STAGES:
        result = stage_with_shuffle_cleanup(apply_stage(spark, docs, sf_dir), name)
        if previous_result:
            previous_result.release()
        docs, previous_result = result.rows, result
    return docs
