"""What customers write in review comments: words of complaint, and topics."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.plans import inputs as inp
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr

WORD = r"\p{L}[\p{L}\p{M}]*"
SATISFIED = 4  # lowest score of a satisfied customer
MESSAGE = "review_comment_message"
COMMENTS_PER_PARTITION = 100_000


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """The text with each accent stored in one character with its letter, where there is one."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def words(text: str) -> Column:
    """Every word of the text in lower case, repeats included."""
    return F.regexp_extract_all(F.lower(composed(text)), F.lit(WORD), F.lit(0))


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word of ``reviews`` (review_score, text), neither null: reviews with it, dissatisfied ones, and lift.

    Lift is the dissatisfied share of the reviews with the word over that of
    all reviews; null if nobody is dissatisfied.
    """
    unhappy = F.col("review_score") < SATISFIED
    # Each review also counts once under null, which gives the totals in the same pass.
    counts = reviews.select(unhappy.alias("unhappy"), F.explode(F.array_append(F.array_distinct(words("text")), F.lit(None).cast("string"))).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("reviews"), F.count_if("unhappy").alias("dissatisfied"))
    counts = materialize(counts)
    total = counts.where("word is null").select((F.col("dissatisfied") / F.col("reviews")).alias("usual"), F.lit(1).alias("j"))
    return counts.where("word is not null").withColumn("j", F.lit(1)).join(F.broadcast(total), "j").select(
        "word", "reviews", "dissatisfied", F.try_divide(F.col("dissatisfied") / F.col("reviews"), F.col("usual")).alias("lift"))


def find_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of review comments, with how much more often dissatisfied customers use them."""
    reviews = inp.current_reviews(spark, data_dir, ["review_score", MESSAGE]).select("review_score", F.col(MESSAGE).alias("text"))
    return complaint_words(reviews.dropna())


def comment_topics(comments: DataFrame, topics: int = 8, vocabulary: int = 20_000, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Latent Dirichlet allocation over ``comments`` (review_id, order_id, review_score, text).

    Returns every comment's (review_id, order_id, review_score, topic), and each topic's ten
    heaviest words.  Words that a tenth of all comments have say little about a
    topic and don't count; nor do words of a single comment.  A comment without
    any other word has topic null.  Comments are dealt to partitions by id and
    sorted there, so a rerun finds the same topics.
    """
    rows = materialize(comments.select("review_id", "order_id", "review_score", words("text").alias("words")))
    word_list = "topic int, words array<string>"
    count = rows.count()
    parts, most = -(-count // COMMENTS_PER_PARTITION), max(2, count // 10)
    # The vectorizer refuses a corpus in which no word is left.
    shared = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count() \
        .where(F.col("count").between(2, most))
    if shared.isEmpty():
        return rows.select("review_id", "order_id", "review_score", F.lit(None).cast("int").alias("topic")), \
            comments.sparkSession.createDataFrame([], word_list)
    rows = rows.repartition(parts, "review_id", "order_id").sortWithinPartitions("review_id", "order_id")
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, minDF=2.0, maxDF=float(most)).fit(rows)
    points = materialize(counter.transform(rows).select("review_id", "order_id", "review_score", "features"))
    model = LDA(k=topics, maxIter=30, seed=seed, optimizer="online").fit(points)
    found = model.transform(points).withColumn("shares", vector_to_array("topicDistribution")).select(
        "review_id", "order_id", "review_score",
        F.when(F.array_max("shares") > 0, F.array_position("shares", F.array_max("shares")).cast("int")).alias("topic"))
    heaviest = [(r["topic"] + 1, [counter.vocabulary[i] for i in r["termIndices"]]) for r in model.describeTopics(10).collect()]
    return materialize(found), comments.sparkSession.createDataFrame(heaviest, word_list)


def find_review_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topics of review comments: typical words, comments, mean score and share of dissatisfied customers.

    Writes the topic of every comment to ``out_dir``.  Comments without a
    telling word form a row of their own, with topic null.
    """
    reviews = inp.current_reviews(spark, data_dir, ["review_score", MESSAGE])
    comments = reviews.where(F.col(MESSAGE).isNotNull()).withColumnRenamed(MESSAGE, "text")
    found, heaviest = comment_topics(comments)
    wr.write_committed(found, out_dir or f"{output_root(spark)}/comment_topics")
    return found.groupBy("topic").agg(
        F.count("*").alias("reviews"), F.avg("review_score").alias("mean_score"),
        F.avg((F.col("review_score") < SATISFIED).cast("int")).alias("dissatisfied_share")) \
        .join(heaviest, "topic", "left").select("topic", "words", "reviews", "mean_score", "dissatisfied_share")
