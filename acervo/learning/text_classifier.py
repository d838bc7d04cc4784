"""Naive Bayes text classifier on hashed tokens, fitted in a small, fixed number of passes.

No tokens or labels are dropped. Features are weighted by their chi-squared association with the
label, so that noise from thousands of tokens does not outweigh the few informative ones.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.text import tokens
from acervo.storage.table import Table

WORD_BUCKETS = 1 << 16
MAX_PARAMETERS = 1 << 27
SMOOTHING = 1.0


@dataclass(frozen=True)
class TextClassifier:
    """Predicts one of `labels` from the `text` column. `model` is None for fewer than 2 labels."""

    labels: list[str]
    model: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        balanced: bool = False,
        n_buckets: int = WORD_BUCKETS,
    ) -> "TextClassifier":
        """Fit on `text, label` rows. If `balanced`, weight classes by inverse frequency.

        The model has `n_buckets` parameters per label. If the total exceeds `MAX_PARAMETERS`, raise
        a `ValueError` asking for fewer buckets rather than dropping labels.
        """
        max_labels = MAX_PARAMETERS // n_buckets
        label_counts = dict(
            sorted(examples_df.groupBy("label").count().take(max_labels + 1))
        )
        if len(label_counts) > max_labels:
            raise ValueError(
                f"{n_buckets} buckets leave room for {max_labels} labels; use fewer"
            )
        labels = list(label_counts)
        total = sum(label_counts.values())
        if len(labels) < 2:
            return cls(labels, None)
        label_index = F.array_position(F.lit(labels), F.col("label")).cast("int") - 1
        class_prior = F.get(
            F.lit([count / total for count in label_counts.values()]), "_target"
        )
        train_df = (
            examples_df.select(_words().alias("_words"), label_index.alias("_target"))
            .withColumn("_share", class_prior)
            .withColumn(
                "_weight",
                1 / (len(labels) * F.col("_share")) if balanced else F.lit(1.0),
            )
        )
        hasher = HashingTF(
            numFeatures=n_buckets, binary=True, inputCol="_words", outputCol="_bag"
        )
        weights = Vectors.dense(
            _compute_chi_squared_weights(train_df, hasher, total, len(labels))
        )
        scaler = ElementwiseProduct(
            scalingVec=weights, inputCol="_bag", outputCol="features"
        )
        naive_bayes = NaiveBayes(
            smoothing=SMOOTHING, labelCol="_target", weightCol="_weight"
        )
        return cls(labels, Pipeline(stages=[hasher, scaler, naive_bayes]).fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        props = Table(spark, path).version().properties
        return cls(
            props["labels"],
            props["model"] and PipelineModel.load(f"{path}/{props['model']}"),
        )

    def save(self, spark: SparkSession, path: str, metrics: dict | None = None) -> None:
        """Save the classifier and its evaluation metrics as a new version at `path`."""
        model_dir = self.model and f"models/{uuid.uuid4().hex}"
        if self.model:
            self.model.save(f"{path}/{model_dir}")
        Table(spark, path).set_properties(
            labels=self.labels, model=model_dir, quality=metrics
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` label and a `probabilities` array in the order of `labels`."""
        if self.model:
            scored_df = self.model.transform(df.withColumn("_words", _words()))
            scored_df = scored_df.select(
                *df.columns, vector_to_array("probability").alias("probabilities")
            )
        else:
            scored_df = df.withColumn("probabilities", F.lit([1.0]))
        argmax = (
            F.array_position("probabilities", F.array_max("probabilities")).cast("int")
            - 1
        )
        return scored_df.withColumn(
            "predicted", F.get(F.lit(self.labels).cast("array<string>"), argmax)
        )

    def probability_of(self, label: str) -> Column:
        """Return the probability of `label` from `predict` output; 0.5 if there are no labels."""
        if label in self.labels:
            return F.get("probabilities", self.labels.index(label))
        return F.lit(0.0 if self.labels else 0.5)

    def evaluate(self, examples_df: DataFrame) -> dict[str, float | None]:
        """Compute accuracy and macro recall on labelled examples, plus ROC AUC for two classes."""
        confidence = (
            F.round(F.get("probabilities", 1), 3)
            if len(self.labels) == 2
            else F.lit(0.0)
        )
        is_correct = F.equal_null("label", "predicted")
        label = F.when(F.col("label").isin(self.labels), F.col("label"))
        counts_pdf = (
            self.predict(examples_df)
            .groupBy(label.alias("label"), confidence.alias("confidence"))
            .agg(F.count("*").alias("n"), F.count_if(is_correct).alias("right"))
            .toArrow()
            .to_pandas()
        )
        if counts_pdf.empty:
            return {
                "test_rows": 0,
                "accuracy": None,
                "mean_recall": None,
                "roc_area": None,
            }
        by_label = counts_pdf.groupby("label", dropna=False)[["n", "right"]].sum()
        is_binary = len(self.labels) == 2 and set(by_label.index) == set(self.labels)
        return {
            "test_rows": int(counts_pdf["n"].sum()),
            "accuracy": float(counts_pdf["right"].sum() / counts_pdf["n"].sum()),
            "mean_recall": float((by_label["right"] / by_label["n"]).mean()),
            "roc_area": (
                _compute_roc_auc(counts_pdf, *self.labels) if is_binary else None
            ),
        }


def _words() -> Column:
    """Hash distinct tokens to integers so `HashingTF` and SQL `hash` assign the same buckets."""
    return F.transform(F.array_distinct(tokens("text")), lambda word: F.xxhash64(word))


def _compute_chi_squared_weights(
    train_df: DataFrame, hasher: HashingTF, n_texts: int, n_labels: int
) -> np.ndarray:
    """Compute a weight from 0 to 1 per bucket, increasing with Pearson's chi-squared statistic."""
    n_buckets = hasher.getNumFeatures()
    buckets = F.array_distinct(
        F.transform("_words", lambda word: F.pmod(F.hash(word), n_buckets))
    )
    counts_df = train_df.select("_target", "_share", F.explode(buckets).alias("bucket"))
    counts_df = counts_df.groupBy("bucket", "_target", "_share").count()
    doc_freq = F.sum("count")
    presence_chi2 = F.sum(F.col("count") ** 2 / F.col("_share")) / doc_freq - doc_freq
    chi2 = F.zeroifnull(F.try_divide(presence_chi2, 1 - doc_freq / n_texts))
    stats_table = counts_df.groupBy("bucket").agg(chi2.alias("statistic")).toArrow()
    chi2_scores = np.zeros(n_buckets)
    chi2_scores[stats_table["bucket"].to_numpy()] = stats_table["statistic"].to_numpy()
    # The weight is 0.5 at four standard deviations above the mean under the null hypothesis.
    midpoint = n_labels - 1 + 4 * np.sqrt(2 * (n_labels - 1))
    return chi2_scores**2 / (chi2_scores**2 + midpoint**2)


def _compute_roc_auc(counts_pdf: pd.DataFrame, neg_label: str, pos_label: str) -> float:
    """Compute ROC AUC as the probability that a positive example scores above a negative one."""
    counts = (
        counts_pdf.pivot(index="confidence", columns="label", values="n")
        .fillna(0)
        .sort_index()
    )
    negatives_below = counts[neg_label].cumsum() - counts[neg_label] / 2
    return float(np.dot(counts[pos_label], negatives_below) / counts.sum().prod())
