"""Labelling and embedding models for the enrichment job: hosted, replayed from a log, or local."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder, HashingEncoder, try_encode
from acervo.backends.http import MAX_IN_FLIGHT, HttpClient
from acervo.functions import model_io
from acervo.operators.relational import with_pushdown_barrier
from acervo.operators.replies import CLASSIFY, EMBED, latest_responses
from acervo.schemas import DOCUMENT_DIM


class Model(Protocol):
    def ask(self, documents: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add `output_col` containing the labeller's free-text answer or the embedder's vector.

        The model is not called for null `text`. The output is null for skipped and failed rows.
        """


@dataclass(frozen=True)
class HostedLabeller:
    """Labels documents using a text-generation endpoint."""

    url: str
    client: HttpClient = HttpClient()
    max_attempts: int = 1

    def ask(self, documents: DataFrame, text: Column, output_col: str) -> DataFrame:
        response = self.client.post_json(
            self.url, model_io.build_label_request(text), self.max_attempts
        )
        answer = model_io.reply_answer(f"{output_col}.status", f"{output_col}.body")
        return documents.withColumn(output_col, response).withColumn(output_col, answer)


@dataclass(frozen=True)
class HostedEmbedder:
    """Embeds the full text of each document using an embedding endpoint."""

    url: str
    client: HttpClient = HttpClient()
    max_attempts: int = 1
    model: str = model_io.EMBEDDING_MODEL

    def ask(self, documents: DataFrame, text: Column, output_col: str) -> DataFrame:
        request = model_io.build_embedding_request(text, self.model)
        response = self.client.post_json(self.url, request, self.max_attempts)
        vector = model_io.reply_vector(f"{output_col}.status", f"{output_col}.body")
        return documents.withColumn(output_col, response).withColumn(output_col, vector)


@dataclass(frozen=True, eq=False)
class RecordedModel:
    """Replays `blob_path, status, body` records (one per path), parsed with `read_reply`."""

    replies: DataFrame
    read_reply: Callable[[str, str], Column]

    def ask(self, documents: DataFrame, text: Column, output_col: str) -> DataFrame:
        responses = self.replies.select(
            "blob_path", F.struct("status", "body").alias(output_col)
        )
        parsed = F.when(
            text.isNotNull(),
            self.read_reply(f"{output_col}.status", f"{output_col}.body"),
        )
        return with_pushdown_barrier(
            documents.join(responses, "blob_path", "left"), **{output_col: parsed}
        )


@dataclass(frozen=True)
class KeywordLabeller:
    """Labels a text as legislation if the excerpt used for labelling contains the keyword."""

    keyword: str = "licen"

    def ask(self, documents: DataFrame, text: Column, output_col: str) -> DataFrame:
        has_keyword = F.lower(model_io.label_excerpt(text)).contains(self.keyword)
        label = F.when(has_keyword, model_io.LEGISLATION).when(
            text.isNotNull(), model_io.SYSTEM
        )
        return documents.withColumn(output_col, label)


@dataclass(frozen=True)
class LocalEmbedder:
    """Embeds documents with an encoder running on the executors."""

    encoder: Encoder = HashingEncoder(DOCUMENT_DIM)

    def ask(self, documents: DataFrame, text: Column, output_col: str) -> DataFrame:
        return documents.withColumn(output_col, try_encode(text, self.encoder))


@dataclass(frozen=True)
class DocumentModels:
    """The labeller and embedder for a run, with an optional limit on concurrent tasks."""

    labeller: Model
    embedder: Model
    max_tasks: int | None = None
    log: DataFrame | None = None

    @classmethod
    def hosted(
        cls,
        label_url: str,
        embed_url: str,
        client: HttpClient,
        max_in_flight: int = MAX_IN_FLIGHT,
    ) -> "DocumentModels":
        """Use two hosted endpoints, each limited to half of the job-wide `max_in_flight`."""
        num_tasks, client = client.within(max_in_flight // 2)
        return cls(
            HostedLabeller(label_url, client),
            HostedEmbedder(embed_url, client),
            num_tasks,
        )

    @classmethod
    def recorded(cls, responses: DataFrame) -> "DocumentModels":
        """Replay the latest logged response for each model and path."""
        return cls(
            RecordedModel(latest_responses(responses, CLASSIFY), model_io.reply_answer),
            RecordedModel(latest_responses(responses, EMBED), model_io.reply_vector),
            log=responses,
        )

    @classmethod
    def stand_ins(cls, max_in_flight: int | None = None) -> "DocumentModels":
        """Use a keyword rule and feature hashing instead of models. A task counts as one call."""
        return cls(KeywordLabeller(), LocalEmbedder(), max_in_flight)

    def asked_only_about(self, paths: DataFrame) -> "DocumentModels":
        """Filter the response log, if any, to these `blob_path`s to avoid aggregating all of it."""
        if self.log is None:
            return self
        return self.recorded(self.log.join(paths, "blob_path", "left_semi"))
