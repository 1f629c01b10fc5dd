"""Word-count and queue jobs over stored tables: functions of (spark, base_dir).

Channels of ``text_lines`` stand for the feeds: ``socket``, ``kafka`` and
``receiver``. Batches and windows are counted on arrival time from 08:00 UTC
on 2026-03-02.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import interval_index
from clickflow.operators import words as wd
from clickflow.operators.generate import weighted_assign
from clickflow.sources.tables import read_table

SLIDE_LENGTH, SLIDE_STEP, TUMBLE = "12 seconds", "6 seconds", "6 seconds"
QUEUE_ORIGIN = wd.TEXT_ORIGIN


def lines(spark: SparkSession, base_dir: str, channel: str | None = None) -> DataFrame:
    df = read_table(spark, base_dir, "text_lines")
    return df if channel is None else df.where(F.col("channel") == channel)


def tokenize_lines(spark: SparkSession, base_dir: str, delimiter: str = " ") -> DataFrame:
    """Every token of every line: (line_id, pos, token)."""
    return wd.tokenize(lines(spark, base_dir), delimiter)


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 3-second arrival batch over all feeds."""
    return wd.batch_word_count(lines(spark, base_dir), " ", "3 seconds")


def channel_batch_word_count(
    spark: SparkSession, base_dir: str, channel: str, delimiter: str, interval: str
) -> DataFrame:
    """Word counts per arrival batch of one feed (the table form of its stream job)."""
    return wd.batch_word_count(lines(spark, base_dir, channel), delimiter, interval)


def word_pairs_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """(batch_id, word, 1) for every token of the socket feed, per 3-second batch."""
    return wd.word_pairs(lines(spark, base_dir, "socket"))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time word counts of the socket feed."""
    return wd.running_word_count(lines(spark, base_dir, "socket"))


def tumbling_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the socket feed in disjoint 6-second windows."""
    return wd.window_word_count(lines(spark, base_dir, "socket"), TUMBLE, TUMBLE)


def sliding_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the socket feed over 12-second windows every 6 seconds."""
    return wd.window_word_count(lines(spark, base_dir, "socket"), SLIDE_LENGTH, SLIDE_STEP)


def window_reduce_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same windows as the sliding count, reduced by key with ``window()`` grouping."""
    return wd.window_reduce_word_count(lines(spark, base_dir, "socket"), SLIDE_LENGTH, SLIDE_STEP)


def incremental_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sliding count maintained by adding entering and subtracting leaving panes."""
    return wd.incremental_window_word_count(lines(spark, base_dir, "socket"), SLIDE_LENGTH, SLIDE_STEP)


def top_words_per_sliding_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent words of each sliding window of the socket feed."""
    return wd.top_words_per_window(sliding_window_word_count(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str, support: float = 0.001) -> DataFrame:
    """Words making up at least 0.1% of all tokens of all feeds."""
    return wd.frequent_words(lines(spark, base_dir), support)


def approx_distinct_words_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct words per 6-second window of the socket feed."""
    return wd.distinct_words_per_window(lines(spark, base_dir, "socket"), TUMBLE)


def weighted_city_assign(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every text line with a city drawn by weight: (line_id, city_id)."""
    cities = read_table(spark, base_dir, "city_weights").select("city_id", "weight")
    assigned = weighted_assign(lines(spark, base_dir).select("line_id"), "line_id", cities, "city_id", seed, "city")
    return assigned.select("line_id", "city_id")


# --- integer queue ------------------------------------------------------------

def queue_stream_sum(spark: SparkSession, base_dir: str, interval: str = "4 seconds") -> DataFrame:
    """Sum of all values queued within each 4-second batch, as 64-bit integers."""
    q = read_table(spark, base_dir, "number_queue")
    return (
        q.withColumn("batch_id", interval_index("queued_ts", QUEUE_ORIGIN, interval))
        .groupBy("batch_id")
        .agg(F.sum(F.col("value").cast("long")).alias("total"))
    )


def queue_sum_one_at_a_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each queued dataset on its own."""
    q = read_table(spark, base_dir, "number_queue")
    return q.groupBy("dataset_id").agg(F.sum(F.col("value").cast("long")).alias("total"))


# --- DuckDB reference SQL over the same tables (views named as the tables) -----------
# Times are epoch microseconds; 1772438400000000 is 2026-03-02T08:00:00Z.

def _tokens_sql(channel: str | None, delimiter: str, interval_us: int, extra: str = "") -> str:
    """Tokens of text_lines as (line_id, arrival_us, batch_id, pos, word), split like the jobs."""
    where = f"WHERE channel = '{channel}'" if channel else ""
    d = delimiter.replace("'", "''")
    return f"""
WITH src AS (
  SELECT line_id, epoch_us(arrival_ts) AS arrival_us, value,
         regexp_replace(value, '(?:{d})+$', '') AS stripped
  FROM text_lines {where}
), split AS (
  SELECT line_id, arrival_us,
         CAST(floor((arrival_us - 1772438400000000) / {interval_us}.0) AS BIGINT) AS batch_id,
         CASE WHEN value <> '' AND stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, '{d}') END AS toks
  FROM src WHERE value IS NOT NULL
), tokens AS (
  SELECT line_id, arrival_us, batch_id, generate_subscripts(toks, 1) AS pos, unnest(toks) AS word
  FROM split
){extra}"""


def _window_sql(channel: str, length_us: int, step_us: int) -> str:
    n = length_us // step_us
    return _tokens_sql(channel, " ", step_us, f""",
panes AS (
  SELECT CAST(floor((arrival_us - 1772438400000000) / {step_us}.0) AS BIGINT) AS pane, word
  FROM tokens
), fanned AS (
  SELECT pane + k AS e, word FROM panes, range({n}) AS r(k)
)
SELECT make_timestamp(1772438400000000 + (e + 1) * {step_us}) AS window_end, word, count(*) AS cnt
FROM fanned GROUP BY ALL""")


TOKENIZE_LINES_SQL = _tokens_sql(None, " ", 3_000_000) + "\nSELECT line_id, CAST(pos AS INTEGER) AS pos, word AS token FROM tokens"

BATCH_WORD_COUNT_SQL = _tokens_sql(None, " ", 3_000_000) + "\nSELECT batch_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"

SOCKET_UNDERSCORE_WORD_COUNT_SQL = (
    _tokens_sql("socket", "_", 2_000_000) + "\nSELECT batch_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)
KAFKA_WORD_COUNT_SQL = (
    _tokens_sql("kafka", " ", 3_000_000) + "\nSELECT batch_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)
RECEIVER_WORD_COUNT_SQL = (
    _tokens_sql("receiver", " ", 5_000_000) + "\nSELECT batch_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)
SOCKET_WORD_COUNT_SQL = (
    _tokens_sql("socket", " ", 3_000_000) + "\nSELECT batch_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)
RUNNING_WORD_COUNT_SQL = _tokens_sql("socket", " ", 3_000_000) + "\nSELECT word, count(*) AS cnt FROM tokens GROUP BY ALL"
WORD_PAIRS_SQL = _tokens_sql("socket", " ", 3_000_000) + "\nSELECT batch_id, word, 1 AS one FROM tokens"

TUMBLING_WINDOW_WORD_COUNT_SQL = _window_sql("socket", 6_000_000, 6_000_000)
SLIDING_WINDOW_WORD_COUNT_SQL = _window_sql("socket", 12_000_000, 6_000_000)

TOP_WORDS_PER_SLIDING_WINDOW_SQL = f"""
WITH w AS ({SLIDING_WINDOW_WORD_COUNT_SQL}
), ranked AS (
  SELECT window_end, word, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, encode(word) ASC) AS rank
  FROM w
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, word, cnt FROM ranked WHERE rank <= 3"""

QUEUE_STREAM_SUM_SQL = """
SELECT CAST(floor((epoch_us(queued_ts) - 1772438400000000) / 4000000.0) AS BIGINT) AS batch_id,
       CAST(sum(value) AS BIGINT) AS total
FROM number_queue GROUP BY ALL"""

QUEUE_SUM_ONE_AT_A_TIME_SQL = """
SELECT dataset_id, CAST(sum(value) AS BIGINT) AS total FROM number_queue GROUP BY ALL"""
