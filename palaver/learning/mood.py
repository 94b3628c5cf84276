"""Train a message mood classifier on manual labels, using words and emoji as features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.operators.feed import filter_text_messages

MOODS = ("negative", "neutral", "positive")

# A token is a run of letters and digits, or a single symbol such as an emoji.
FEATURE_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def get_labeled_texts(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return deduplicated text messages with their ``mood`` and ``held_out`` flag, if labeled."""
    texts = (
        filter_text_messages(feed)
        .select("message_id", "chat_id", "body")
        .dropDuplicates(["message_id"])
    )
    return texts.join(labels, "message_id", "left")


@dataclass(frozen=True)
class MoodModel:
    """Naive Bayes classifier on hashed features. Trains in one pass and has a fixed model size."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, texts: DataFrame, n_features: int = 1 << 16, smoothing: float = 0.5
    ) -> MoodModel:
        """Train on the ``body`` of the texts that have a valid mood label and are not held out."""
        label = F.array_position(F.lit(list(MOODS)), F.col("mood")) - 1
        training = texts.filter("NOT held_out").select("body", label.alias("label"))
        # Add one empty text per class to smooth the priors and retain classes with no examples.
        placeholders = texts.sparkSession.range(len(MOODS)).selectExpr(
            "'' AS body", "id AS label"
        )
        stages = [
            RegexTokenizer(
                inputCol="body", outputCol="parts", pattern=FEATURE_PATTERN, gaps=False
            ),
            HashingTF(
                inputCol="parts",
                outputCol="features",
                numFeatures=n_features,
                binary=True,
            ),
            NaiveBayes(smoothing=smoothing),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                training.filter("label >= 0").unionByName(placeholders)
            )
        )

    @classmethod
    def load(cls, folder: str) -> MoodModel:
        """Load a saved model."""
        return cls(PipelineModel.load(f"{folder}/model"))

    def save(self, folder: str) -> None:
        """Save the model to a folder, which must not already contain one."""
        self.pipeline.save(f"{folder}/model")

    def predict(self, texts: DataFrame) -> DataFrame:
        """Replace ``body`` with the ``predicted`` mood and the probability of each mood."""
        probabilities = F.col("chances")
        return (
            self.pipeline.transform(texts)
            .withColumn("chances", vector_to_array(F.col("probability")))
            .withColumn(
                "best", F.expr("int(array_position(chances, array_max(chances)))")
            )
            .select(
                *(name for name in texts.columns if name != "body"),
                F.element_at(F.lit(list(MOODS)), F.col("best")).alias("predicted"),
                *(probabilities[i].alias(f"p_{mood}") for i, mood in enumerate(MOODS)),
            )
        )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out count, ``accuracy`` and majority-class ``baseline``."""
    return (
        _filter_held_out(predictions)
        .groupBy("mood")
        .agg(F.count("*").alias("n"), F.expr("count_if(predicted = mood) AS n_right"))
        .selectExpr(
            "nvl(sum(n), 0) AS n_held_out",
            "sum(n_right) / sum(n) AS accuracy",
            "max(n) / sum(n) AS baseline",
        )
    )


def held_out_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count held-out messages by true ``mood`` and prediction, with their share of the true mood."""
    counts = (
        _filter_held_out(predictions)
        .groupBy("mood", "predicted")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("mood"))
    )


def _filter_held_out(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("held_out") & F.col("mood").isin(*MOODS))
