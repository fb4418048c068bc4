"""Sentiment classification and topic modelling of review comments."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    unwrap_udt,
    when,
)

from orderloom import defaults
from orderloom.functions.dates import to_year_month, timestamp_ntz_literal
from orderloom.functions.measures import has_valid_score
from orderloom.functions.text import words
from orderloom.models.features import positive_probability
from orderloom.models.store import ModelStore
from orderloom.operators.frames import literal_frame
from orderloom.operators.skew import repartition_to_core_multiple, lookup_join
from orderloom.schemas import UNKNOWN
from orderloom.scratch import materialize, materialize_with_count, resolve_output_folder
from orderloom.sources.inputs import Source, open_inputs

_NUM_HASH_FEATURES = 2**16

_MIN_REVIEWS = 3
# Words in more than this fraction of comments are treated as stop words, regardless of language.
_MAX_DOC_FREQUENCY = 0.1
_TOP_TERMS_PER_TOPIC = 8
_TOPIC_SCHEMA = (
    "review_month string, topic int, top_terms string, reviews bigint, share_pct double, "
    "avg_score double"
)


def _tokenize_comments() -> Column:
    return words(concat_ws(" ", "review_comment_title", "review_comment_message"))


def review_text_classifier(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = defaults.TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability that each review with a message from `cutoff` onwards is negative.

    Scores of 1 and 2 are labelled negative, and 4 and 5 positive. Naive Bayes is trained in one
    pass on the words of earlier titles and messages, so reviews without a usable score also get a
    prediction.
    """
    reviews = open_inputs(spark, source).reviews.filter(
        "review_comment_message IS NOT NULL"
    )
    reviews = reviews.withColumn(
        "is_unhappy",
        expr(
            "CASE WHEN review_score IN (1, 2) THEN 1 WHEN review_score IN (4, 5) THEN 0 END"
        ),
    )
    is_before_cutoff = col("review_creation_date") < timestamp_ntz_literal(cutoff)
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )

    def extract_features(df: DataFrame) -> DataFrame:
        return hashing_tf.transform(df.withColumn("words", _tokenize_comments()))

    store = ModelStore(spark, resolve_output_folder(spark, output), "review_mood")
    if retrain:
        training_df = extract_features(
            reviews.filter(is_before_cutoff & isnotnull("is_unhappy"))
        )
        store.train(NaiveBayes(labelCol="is_unhappy", smoothing=0.1), training_df)
    scored = store.current().predict(
        NaiveBayesModel,
        extract_features(reviews.filter(~is_before_cutoff)),
        positive_probability(),
        lit(0.5),
    )
    return scored.selectExpr(
        "review_id", "order_id", "is_unhappy", "predicted AS unhappy_probability"
    )


def review_topics(
    spark: SparkSession,
    source: Source,
    topics: int = 8,
    passes: int = 15,
    num_features: int = 2**15,
) -> DataFrame:
    """Extract topics from review comments with LDA and report each topic's monthly share.

    Each comment is assigned to its dominant topic, in the month its review was created. Comments
    containing only stop words and rare words are assigned to topic 0. Each topic is reported with
    its top terms and the mean score of its reviews.

    Each of the `passes` iterations reads every comment. All remaining words are hashed into
    `num_features` buckets, so the vocabulary is not truncated. Each bucket is labelled with its
    most frequent word.
    """
    reviews = open_inputs(spark, source).reviews
    comments, comment_count = materialize_with_count(
        reviews.filter(
            "coalesce(review_comment_title, review_comment_message) IS NOT NULL"
        ).select(
            monotonically_increasing_id().alias("comment"),
            coalesce(to_year_month("review_creation_date"), lit(UNKNOWN)).alias(
                "review_month"
            ),
            when(has_valid_score(), col("review_score")).alias("score"),
            array_distinct(_tokenize_comments()).alias("words"),
        )
    )
    tokens = comments.select("comment", explode("words").alias("word"))
    doc_frequencies = tokens.groupBy("word").count()
    vocabulary, vocabulary_size = materialize_with_count(
        doc_frequencies.filter(
            col("count").between(_MIN_REVIEWS, _MAX_DOC_FREQUENCY * comment_count)
        )
    )
    if not vocabulary_size:
        return literal_frame(spark, [], _TOPIC_SCHEMA)

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    )
    tokens_by_comment = lookup_join(
        tokens, vocabulary.select("word"), "word", "left_semi"
    ).groupBy("comment")
    corpus = comments.drop("words").join(
        tokens_by_comment.agg(collect_list("word").alias("words")), "comment", "left"
    )
    corpus = materialize(corpus.withColumn("words", coalesce("words", array())))
    # Each iteration waits for its slowest task, so balance the partitions evenly across all cores.
    documents = hashing_tf.transform(repartition_to_core_multiple(corpus, "comment"))
    model = LDA(
        k=topics,
        seed=0,
        maxIter=passes,
        learningOffset=0.01,
        subsamplingRate=1.0,
        optimizeDocConcentration=False,
    ).fit(documents)
    top_term_indices = [
        topic.termIndices
        for topic in sorted(model.describeTopics(_TOP_TERMS_PER_TOPIC).collect())
    ]
    term_by_index = dict(
        hashing_tf.transform(vocabulary.withColumn("words", array("word")))
        .withColumn("column", unwrap_udt("features")["indices"][0])
        .filter(
            col("column").isin(
                [index for indices in top_term_indices for index in indices]
            )
        )
        .groupBy("column")
        .agg(max_by("word", struct("count", "word")))
        .collect()
    )
    top_terms = [
        " ".join(term_by_index[i] for i in indices if i in term_by_index)
        for indices in top_term_indices
    ]
    dominant_topic_sql = (
        "if(array_max(mix) > 0, int(array_position(mix, array_max(mix))), 0)"
    )
    monthly_total = F.sum("reviews").over(Window.partitionBy("review_month"))
    return (
        model.transform(documents)
        .withColumn("mix", vector_to_array(col("topicDistribution")))
        .groupBy("review_month", expr(dominant_topic_sql).alias("topic"))
        .agg(count("*").alias("reviews"), avg("score").alias("avg_score"))
        .select(
            "review_month",
            "topic",
            get(lit(top_terms), col("topic") - 1).alias("top_terms"),
            "reviews",
            (col("reviews") * 100 / monthly_total).alias("share_pct"),
            "avg_score",
        )
    )
