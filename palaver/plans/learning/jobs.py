"""Machine learning jobs for topics, moods, writing styles and lexicons."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.learning import mood, styles, topics, word_lists
from palaver.operators.assembly import assemble_messages
from palaver.plans import inputs
from palaver.sources.tables import read_table
from palaver.workspace import materialize, create_result_folder, store

FIRST_SCORED_DAY = date(2024, 7, 1)

logger = logging.getLogger(__name__)


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ten-topic model on all chat days and return each topic's top terms."""
    model = topics.TopicModel.fit(_chat_days(spark, data_dir))
    model.save(create_result_folder(spark, "topics"))
    return model.terms()


def chat_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model and return each chat's topic distribution."""
    documents = _chat_days(spark, data_dir)
    return topics.TopicModel.fit(documents).chat_topics(documents)


def topic_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dominant topic of newer chat days with a saved model trained on older ones."""
    documents = _chat_days(spark, data_dir)
    folder = create_result_folder(spark, "topics")
    is_new = F.col("day") >= FIRST_SCORED_DAY
    topics.TopicModel.fit(documents.filter(~is_new)).save(folder)
    return topics.TopicModel.load(spark, folder).main_topics(documents.filter(is_new))


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate several topic counts on held-out chat days and flag the best one."""
    return topics.choose_topic_count(_chat_days(spark, data_dir))


def mood_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a mood classifier, save it with its held-out accuracy and score all text messages."""
    texts = _rated_texts(spark, data_dir)
    model = mood.MoodModel.fit(texts)
    folder = create_result_folder(spark, "mood-model")
    model.save(folder)
    accuracy = mood.held_out_accuracy(model.predict(texts.filter("held_out")))
    logger.info(
        "mood model: %s", store(accuracy, f"{folder}/accuracy").first().asDict()
    )
    return model.predict(texts.drop("mood"))


def mood_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mood classifier's confusion matrix on the held-out set."""
    texts = _rated_texts(spark, data_dir)
    return mood.held_out_confusion_matrix(
        mood.MoodModel.fit(texts).predict(texts.filter("held_out"))
    )


def smiley_taught_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a corpus-specific sentiment lexicon using smileys as weak labels."""
    return word_lists.learn_word_scores_from_smileys(
        inputs.messages(spark, data_dir),
        read_table(spark, data_dir, "smiley_scores"),
        read_table(spark, data_dir, "stop_words"),
    )


def lexicon_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new lexicon terms that are used in similar contexts to flagged words."""
    return word_lists.suggest_lexicon_terms(
        inputs.messages(spark, data_dir),
        inputs.lexicon(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
    )


def sender_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster participants into four writing styles."""
    return styles.sender_style_clusters(inputs.messages(spark, data_dir))


def _chat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    stop_words = read_table(spark, data_dir, "stop_words")
    messages = assemble_messages(inputs.lines(spark, data_dir), for_counting=True)
    return topics.build_chat_day_documents(messages, stop_words)


def _rated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "mood_labels")
    return materialize(mood.get_labeled_texts(inputs.feed(spark, data_dir), labels))
