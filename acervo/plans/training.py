"""Training jobs that fit a model, save it and apply it to the full dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.encoders import encode
from acervo.learning.corpus_encoder import CorpusEncoder
from acervo.learning.projection import Projection
from acervo.learning.splits import TEST, TRAIN
from acervo.learning.text_classifier import TextClassifier
from acervo.plans.outcome import Outcome, finish_job
from acervo.search.clustering import find_topics
from acervo.storage.scratch import stage
from acervo.storage.table import Table


def train_text_classifier(
    examples: DataFrame,
    model_path: str,
    pos_label: str | None = None,
    balanced: bool = False,
) -> Outcome:
    """Fit on the train split, evaluate on the test split and add `predicted` to every row.

    If `pos_label` is given, also add the predicted `probability` of that label.
    """
    df = stage(examples, "examples").rows
    classifier = TextClassifier.fit(df.where(F.col("split") == TRAIN), balanced)
    metrics = classifier.evaluate(df.where(F.col("split") == TEST))
    classifier.save(df.sparkSession, model_path, metrics)
    predictions = classifier.predict(df)
    if pos_label:
        predictions = predictions.withColumn(
            "probability", classifier.probability_of(pos_label)
        )
    return finish_job("train classifier", predictions.drop("probabilities"), **metrics)


def train_corpus_encoder(pairs: DataFrame, model_path: str, width: int) -> Outcome:
    """Fit an encoder on the train split and add `question_vec` and `answer_vec` to all pairs."""
    df = stage(pairs, "pairs").rows
    encoder = CorpusEncoder.fit(df.where(F.col("split") == TRAIN), width)
    encoder.save(df.sparkSession, model_path)
    vector_cols = {
        f"{column}_vec": encode(column, encoder) for column in ("question", "answer")
    }
    return finish_job("train encoder", df.withColumns(vector_cols), width=encoder.width)


def train_projection(
    points: DataFrame, model_path: str, width: int, n_axes: int
) -> Outcome:
    """Fit principal components on all vectors and add each vector's projection as `reduced`."""
    staged = stage(points, "vectors")
    projection = Projection.fit(staged.rows, width, n_axes)
    projection.save(points.sparkSession, model_path)
    projected = staged.rows.withColumn("reduced", projection.apply("vector"))
    return finish_job("train projection", projected, vectors=staged.count)


def cluster_topics(
    tickets: DataFrame, topics_path: str, n_topics: int, width: int
) -> Outcome:
    """Cluster `custom_id, vector` rows into topics and store each topic's centroid and size."""
    topics = find_topics(tickets, "custom_id", n_topics, width)
    written = Table(tickets.sparkSession, topics_path).replace(
        topics.centres.coalesce(1)
    )
    return finish_job("cluster topics", topics.members, topics=written.count)
