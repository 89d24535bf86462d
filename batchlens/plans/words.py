"""Free-text corpus jobs over ``text_lines``: word counts, vocabulary,
token positions and distinct lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import tokens
from batchlens.operators import aggregates
from batchlens.operators.distinct import distinct_keys
from batchlens.operators.ingest import explode_tokens
from batchlens.operators.ordering import top_k_counts
from batchlens.operators.topics import topic_mix
from batchlens.plans import sql
from batchlens.session import materialize, read_table
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_kv_text, write_sharded

TABLE = "text_lines"


def word_counts_of(lines: DataFrame, line: str = "line") -> DataFrame:
    """(word, count) over every non-null line, repeated lines included."""
    return aggregates.word_count(lines.where(F.col(line).isNotNull()), line, "word")


def distinct_lines_of(lines: DataFrame, line: str = "line") -> DataFrame:
    """Each distinct non-null line value once, compared exactly."""
    return distinct_keys(lines.select(F.col(line).alias("line")), "line")


def neighbouring_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """(first_word, second_word) for every two neighbouring tokens of a line."""
    words = lines.select(tokens(F.col(line)).alias("words")).where(F.size("words") > 1)
    pair = F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first_word"),
                        F.expr("slice(words, 2, size(words) - 1)").alias("second_word"))
    return words.select(F.inline(pair)).toDF("first_word", "second_word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each whitespace-delimited token occurs over the corpus."""
    return word_counts_of(read_table(spark, tables_dir, TABLE))


def token_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: line_id, 1-based position, word."""
    lines = read_table(spark, tables_dir, TABLE).select("line_id", "line")
    out = explode_tokens(lines, "line", "word", position="position")
    return out.select("line_id", F.col("position").cast("int"), "word")


def distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary: every distinct token."""
    lines = read_table(spark, tables_dir, TABLE).select("line")
    return explode_tokens(lines, "line", "word").distinct()


def top_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose count is among the five largest distinct counts."""
    return top_k_counts(word_count(spark, tables_dir), "word", "count", 5)


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole lines of the corpus."""
    return distinct_lines_of(read_table(spark, tables_dir, TABLE))


def corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word the files that contain it: occurrences, number of files
    with the word, and a weight, occurrences times ln(all files / files with
    the word). The index is stored in order of words, so that a look-up reads
    few row groups."""
    lines = read_table(spark, tables_dir, TABLE).select("source_file", "line")
    n_files = lines.select("source_file").distinct().count()
    counts = materialize(explode_tokens(lines, "line", "word").groupBy("word", "source_file").agg(
        F.count(F.lit(1)).alias("count")))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    index = counts.join(files, "word").select(
        "word", "source_file", "count", "files", (F.col("count") * F.log(F.lit(n_files) / F.col("files"))).alias("weight"))
    return materialize(index.repartitionByRange("word", "source_file").sortWithinPartitions("word"), "search-index")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first_word, second_word, count, score) of all neighbouring words of a
    line. The score is positive if the two stand together more often than
    chance would have it: count * ln(count * all pairs / (pairs with this first
    word * pairs with this second word)).

    The totals are written as tables, so that Spark can split the pairs of a
    very frequent word over several tasks when it joins them."""
    pairs = materialize(neighbouring_words(read_table(spark, tables_dir, TABLE)).groupBy(
        "first_word", "second_word").agg(F.count("*").alias("count")), "word-pairs")
    everything = pairs.agg(F.sum("count")).first()[0]
    firsts, seconds = (materialize(pairs.groupBy(word).agg(F.sum("count").cast("double").alias(total)), total)
                       for word, total in (("first_word", "firsts"), ("second_word", "seconds")))
    pairs = pairs.join(firsts, "first_word").join(seconds, "second_word")
    likeness = F.col("count") * F.lit(everything).cast("double") / (F.col("firsts") * F.col("seconds"))
    return pairs.select("first_word", "second_word", "count", (F.col("count") * F.log(likeness)).alias("score"))


def corpus_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, topic, share, words): what the corpus is about, as ten
    topics with their most likely words, and every file's mix of them."""
    return topic_mix(read_table(spark, tables_dir, TABLE), "line", "source_file")


def word_count_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with each distinct line counted once."""
    return word_counts_of(dedup_lines(spark, tables_dir))


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count words of every file below ``input_path`` and write
    ``word<TAB>count`` text sorted by word; an existing output is an error."""
    counts = word_counts_of(read_lines(spark, input_path))
    write_kv_text(counts, output_path, ["word", "count"], order_by=["word"], mode="errorifexists")


def run_dedup_lines(spark: SparkSession, input_path: str, output_path: str, shards: int = 2,
                    mode: str = "errorifexists") -> None:
    """Write the distinct lines of all files below ``input_path`` as
    hash-disjoint shards, each sorted, every line ending in a tab.
    Pass ``mode="overwrite"`` to replace an existing output folder."""
    distinct = distinct_lines_of(read_lines(spark, input_path))
    write_sharded(distinct, output_path, "line", shards, mode=mode, trailing_tab=True)


# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
_TOKENS = f"SELECT unnest({sql.tokens('line')}) AS word FROM text_lines WHERE line IS NOT NULL"
_COUNTS = f"SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({_TOKENS}) GROUP BY word"
WORD_COUNT_SQL = _COUNTS
TOKEN_EXPLODE_SQL = (
    f"SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word "
    f"FROM (SELECT line_id, {sql.tokens('line')} AS t FROM text_lines WHERE line IS NOT NULL)"
)
DISTINCT_WORDS_SQL = f"SELECT DISTINCT word FROM ({_TOKENS})"
TOP_FREQUENT_WORDS_SQL = sql.top_k_counts(_COUNTS, "word")
DEDUP_LINES_SQL = "SELECT DISTINCT line FROM text_lines WHERE line IS NOT NULL"
WORD_COUNT_DISTINCT_LINES_SQL = (
    f"SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest({sql.tokens('line')}) AS word "
    f"FROM ({DEDUP_LINES_SQL})) GROUP BY word"
)
CORPUS_SEARCH_INDEX_SQL = (
    f"WITH words AS (SELECT source_file, unnest({sql.tokens('line')}) AS word FROM text_lines WHERE line IS NOT NULL), "
    f"files AS (SELECT word, count(DISTINCT source_file) AS files FROM words GROUP BY word) "
    f"SELECT word, source_file, CAST(count(*) AS BIGINT) AS count, CAST(any_value(files) AS BIGINT) AS files, "
    f"count(*) * ln((SELECT count(DISTINCT source_file) FROM text_lines) / any_value(files)) AS weight "
    f"FROM words JOIN files USING (word) GROUP BY word, source_file"
)
CORPUS_PHRASES_SQL = (
    f"WITH lines AS (SELECT {sql.tokens('line')} AS t FROM text_lines WHERE line IS NOT NULL), "
    f"pairs AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM lines WHERE len(t) > 1), "
    f"counts AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS count FROM pairs GROUP BY 1, 2) "
    f"SELECT first_word, second_word, count, count * ln(count * (sum(count) OVER ())::DOUBLE "
    f"/ ((sum(count) OVER (PARTITION BY first_word))::DOUBLE * sum(count) OVER (PARTITION BY second_word))) AS score FROM counts"
)
