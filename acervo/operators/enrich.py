"""Document classification and embedding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.backends.encoders import DEFAULT_BATCH_SIZE, Encoder, encode
from acervo.backends.models import DocumentModels, Model
from acervo.functions import model_io
from acervo.functions.text import decode_utf8, is_blank
from acervo.functions.vectors import zeros
from acervo.operators.incremental import text_files
from acervo.schemas import DOCUMENT_DIM


def readable_documents(silver: DataFrame) -> DataFrame:
    """Return `blob_path, file_name, text` for text files that are valid UTF-8 and not blank."""
    decoded = text_files(silver).select(
        "blob_path", "file_name", decode_utf8("content").alias("text")
    )
    return decoded.where(~is_blank("text"))


def build_model_requests(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the classification `prompt` and the two request bodies, `label_body` and `embed_body`."""
    return documents.withColumns(
        {
            "prompt": model_io.build_label_prompt(text_col),
            "label_body": model_io.build_label_request(text_col),
            "embed_body": model_io.build_embedding_request(text_col),
        }
    )


def classify_documents(
    documents: DataFrame, classifier: Model, text_col: str = "text"
) -> DataFrame:
    """Add `classification` and a `label_failed` flag for calls that returned no recognized label.

    Blank texts are not sent to the model. Both blanks and failures get the default label.
    """
    responses = classifier.ask(documents, _null_if_blank(text_col), "_answer")
    return responses.select(
        *documents.columns,
        model_io.normalize_label("_answer").alias("classification"),
        (~is_blank(text_col) & model_io.recognised_label("_answer").isNull()).alias(
            "label_failed"
        ),
    )


def embed_documents(
    documents: DataFrame,
    embedder: Model,
    text_col: str = "text",
    dim: int = DOCUMENT_DIM,
) -> DataFrame:
    """Add `embedding` and an `embedding_failed` flag for calls that returned no vector.

    Blank texts are not sent to the model. Both blanks and failures get a zero vector of size `dim`.
    """
    responses = embedder.ask(documents, _null_if_blank(text_col), "_vector")
    return responses.select(
        *documents.columns,
        F.coalesce("_vector", zeros(dim)).alias("embedding"),
        (~is_blank(text_col) & F.isnull("_vector")).alias("embedding_failed"),
    )


def enrich_documents(
    documents: DataFrame, models: DocumentModels, text_col: str = "text"
) -> DataFrame:
    """Classify and embed each text. The models fail independently; `called` is false for blanks."""
    if models.max_tasks:
        documents = documents.repartition(models.max_tasks)
    classified = classify_documents(documents, models.labeller, text_col)
    return embed_documents(classified, models.embedder, text_col).withColumn(
        "called", ~is_blank(text_col)
    )


def embed_corpus(
    corpus: DataFrame,
    encoder: Encoder,
    text_col: str = "text",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add `embeddings` for each full text. There is no fallback: an error fails the job."""
    return corpus.withColumn("embeddings", encode(text_col, encoder, batch_size))


def _null_if_blank(text_col: str) -> Column:
    return F.when(~is_blank(text_col), F.col(text_col))
