"""Queries that run each operator on its full input table, given `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.llm import (
    decontamination,
    jaccard_join,
    language_model,
    packing,
    pii,
    quality,
    toxicity,
)
from acervo.llm.token_counts import CountCache, count_tokens
from acervo.llm.tokenizer import Tokenizer
from acervo.llm.training import DEFAULT_THRESHOLD, in_fold
from acervo.schemas import DOCUMENTS
from acervo.sources.tables import Tables
from acervo.storage.scratch import scratch_path

CORPUS_TABLES = {
    "documents": DOCUMENTS,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `CORPUS_TABLES`, with the session set to send Python batches of a few megabytes."""
    tables = Tables(spark, data_dir)
    return spark.read.schema(CORPUS_TABLES[name]).parquet(tables.path(name))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ID checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.load(spark, PACKING_TOKENIZER)
    chunks = packing.tokenize_and_split(documents, tokenizer, END_OF_DOCUMENT)
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document from a cold cache; flag those over the sequence length."""
    documents = read_table(spark, data_dir, "documents")
    cache = CountCache(spark, scratch_path(spark, "token-counts"))
    counts = count_tokens(
        documents, Tokenizer.load(spark, COUNTING_TOKENIZER), cache
    ).rows
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality.fit_quality_model(documents, labels)
    return _with_prediction(quality.score_quality(documents, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training.

    `predicted` uses the default threshold, while `rejected` uses the per-language threshold.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _with_prediction(
        toxicity.flag_toxic(documents, labels).drop("lang"), held_out
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, entity span digest and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = language_model.fit_language_model(documents.where(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at 4-word shingle Jaccard >= 0.85."""
    rule = jaccard_join.JoinRule(shingle_words=4, similarity=0.85)
    return jaccard_join.link_documents(read_table(spark, data_dir, "documents"), rule)


def _with_prediction(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )
