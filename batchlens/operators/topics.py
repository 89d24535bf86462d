"""What lines of text are about: topics, their words, and each group's mix."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.session import materialize

#: Words in over this share of all lines say nothing about a topic.
COMMON_SHARE = 0.1


def topic_words(text: Column) -> Column:
    """Runs of letters in lower case; null text has none."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")), F.array().cast("array<string>"))


def topic_vocabulary(words: DataFrame, size: int) -> list[str]:
    """The ``size`` words of column ``words`` that most lines hold, without
    those in over a tenth of the lines and those in one line only."""
    n_lines = words.count()
    lines = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count("*").alias("lines"))
    telling = lines.where((F.col("lines") > 1) & (F.col("lines") <= COMMON_SHARE * n_lines))
    return [r.word for r in telling.orderBy(F.desc("lines"), "word").limit(size).collect()]


def topic_mix(lines: DataFrame, text: str, group: str, topics: int = 10, vocabulary: int = 1 << 15,
              typical: int = 10, passes: int = 20, seed: int = 1) -> DataFrame:
    """(group, topic: int, share: double, words: array<string>): how much of
    each group's text every topic makes up, and the topic's ``typical`` most
    likely words. The shares of a group add up to 1.

    Topics are learned by latent Dirichlet allocation with a line as the unit,
    so few large groups do as well as many small ones. Each of the ``passes``
    learns from a tenth of the lines, drawn anew. The mix covers all lines that
    hold a word of the vocabulary, each weighted by its number of words. The
    driver and every task hold ``topics`` x ``vocabulary`` numbers, whatever
    the size of the corpus. A group without any word of the vocabulary has no
    rows, nor has a corpus without one.
    """
    words = materialize(lines.select(F.col(group).alias("_group"), topic_words(F.col(text)).alias("words")).where(
        F.size("words") > 0), "topic-words")
    listed = topic_vocabulary(words, vocabulary)
    kind = lines.schema[group].dataType.simpleString()
    if not listed:
        return lines.sparkSession.createDataFrame([], f"`{group}` {kind}, topic int, share double, words array<string>")
    counter = CountVectorizerModel.from_vocabulary(listed, "words", "features")
    counts = materialize(counter.transform(words).select("_group", "features", F.size("words").alias("_n")), "topic-counts")
    model = LDA(k=topics, maxIter=passes, seed=seed, optimizer="online", subsamplingRate=0.1,
                topicDistributionCol="_mix").fit(counts)
    typical_words = F.create_map(*[part for row in model.describeTopics(typical).collect() for part in (
        F.lit(row.topic), F.array(*[F.lit(listed[n]) for n in row.termIndices]))])
    # a line without any word of the vocabulary has a mix of zeros
    mixes = model.transform(counts).select("_group", "_n", vector_to_array("_mix").alias("_mix")).where(
        F.array_max("_mix") > 0)
    mix = mixes.select("_group", "_n", F.posexplode("_mix").alias("topic", "_part")).groupBy("_group", "topic").agg(
        (F.sum(F.col("_n") * F.col("_part")) / F.sum("_n")).alias("share"))
    return mix.select(F.col("_group").alias(group), "topic", "share", typical_words[F.col("topic")].alias("words"))
