"""Build `text, label, split` datasets for training the text classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions import paths
from acervo.functions.model_io import LEGISLATION, SYSTEM, label_excerpt
from acervo.functions.text import is_blank
from acervo.learning.splits import split_by_name
from acervo.operators.enrich import readable_documents
from acervo.operators.incremental import html_pages
from acervo.operators.pages import LINK_ORDER, extract_article_text, listed_links
from acervo.operators.relational import skew_safe_join, with_pushdown_barrier
from acervo.operators.tickets import ANALYSIS, GUIDANCE, QUESTION, STEPS, is_resolved

RESOLVED = "resolved"
UNRESOLVED = "unresolved"


def build_label_examples(silver_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each document's classification excerpt and its ledger label, if unambiguous."""
    min_label = F.min("classification")
    max_label = F.max("classification")
    labels_df = (
        ledger_df.where(F.col("classification").isin(LEGISLATION, SYSTEM))
        .groupBy("file_name")
        .agg(F.when(min_label == max_label, min_label).alias("label"))
    )
    documents_df = readable_documents(silver_df).withColumn(
        "text", label_excerpt("text")
    )
    return skew_safe_join(documents_df, labels_df, "file_name").select(
        "blob_path", "text", "label", split_by_name("blob_path", "label").alias("split")
    )


def build_category_examples(
    index_pages_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Label each stored article with the main category under which it was first listed."""
    labels_df = (
        listed_links(index_pages_df)
        .groupBy(paths.bronze_path("link").alias("blob_path"))
        .agg(F.min_by("main_cat", F.struct(*LINK_ORDER)).alias("label"))
    )
    texts_df = extract_article_text(html_pages(bronze_df).select("blob_path", "html"))
    articles_df = with_pushdown_barrier(texts_df, text=F.col("text")).where(
        ~is_blank("text")
    )
    labelled_df = articles_df.join(labels_df, "blob_path", "left")
    return labelled_df.withColumn("split", split_by_name("blob_path", "label"))


def build_outcome_examples(tickets_df: DataFrame) -> DataFrame:
    """Label each complete ticket's question and analysis as resolved or unresolved."""
    return tickets_df.select(
        "source_file",
        F.concat_ws("\n", QUESTION, ANALYSIS).alias("text"),
        F.when(is_resolved(), RESOLVED).otherwise(UNRESOLVED).alias("label"),
        split_by_name("source_file").alias("split"),
    )


def build_question_answer_pairs(tickets_df: DataFrame) -> DataFrame:
    """Pair each complete ticket's `question` with an `answer` built from its guidance and steps."""
    return tickets_df.select(
        "source_file",
        split_by_name("source_file").alias("split"),
        F.col(QUESTION).alias("question"),
        F.concat_ws("\n", GUIDANCE, STEPS).alias("answer"),
    )
