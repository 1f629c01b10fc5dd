"""Word-count operators over text lines, shared by tables and stream micro-batches.

Tokens follow the line-splitting rule of :func:`split_drop_trailing`: words
compare as exact text, so case, Unicode form, punctuation and the empty token
all distinguish words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import split_drop_trailing
from clickflow.functions.time import interval_index, parse_duration_micros, to_micros, window_end_micros
from clickflow.operators.windows import panes_per_window, pane_counts, sliding_counts, top_k_per_group

TEXT_ORIGIN = "2026-03-02T08:00:00Z"


def tokenize(lines: DataFrame, delimiter: str = " ", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and ``token``. Null lines give none."""
    return lines.select(
        *keep, F.posexplode(split_drop_trailing("value", delimiter)).alias("_pos", "token")
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "token")


def words(lines: DataFrame, delimiter: str = " ", keep: tuple[str, ...] = ("arrival_ts",)) -> DataFrame:
    """One row per token occurrence as ``word``, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(split_drop_trailing("value", delimiter)).alias("word"))


def batch_word_count(
    lines: DataFrame,
    delimiter: str = " ",
    interval: str = "3 seconds",
    origin: str = TEXT_ORIGIN,
    ts_col: str = "arrival_ts",
) -> DataFrame:
    """Word counts per arrival batch: (batch_id, word, cnt); nothing carries over."""
    w = words(lines, delimiter, keep=(ts_col,))
    return (
        w.withColumn("batch_id", interval_index(ts_col, origin, interval))
        .groupBy("batch_id", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def word_pairs(
    lines: DataFrame, delimiter: str = " ", interval: str = "3 seconds", origin: str = TEXT_ORIGIN
) -> DataFrame:
    """An unaggregated (batch_id, word, one=1) row per token occurrence."""
    return words(lines, delimiter).select(
        interval_index("arrival_ts", origin, interval).alias("batch_id"),
        "word",
        F.lit(1).cast("int").alias("one"),
    )


def running_word_count(lines: DataFrame, delimiter: str = " ") -> DataFrame:
    """All-time count per word: (word, cnt)."""
    return words(lines, delimiter).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def window_word_count(
    lines: DataFrame, length: str, step: str, origin: str = TEXT_ORIGIN, delimiter: str = " "
) -> DataFrame:
    """Word counts per window [end - length, end), ends every ``step`` (pane sums)."""
    return sliding_counts(words(lines, delimiter), "arrival_ts", ["word"], length, step, origin)


def window_reduce_word_count(
    lines: DataFrame, length: str, step: str, origin: str = TEXT_ORIGIN, delimiter: str = " "
) -> DataFrame:
    """Word counts per sliding window using Spark's ``window()`` grouping.

    Each token row is assigned to every window that contains it and the
    ``(1)`` weights are reduced by (window, word). ``startTime`` aligns the
    windows to ``origin`` instead of the epoch.
    """
    length_us, step_us = parse_duration_micros(length), parse_duration_micros(step)
    start_us = to_micros(origin) % step_us
    win = F.window(
        "arrival_ts", f"{length_us} microseconds", f"{step_us} microseconds", f"{start_us} microseconds"
    )
    return (
        words(lines, delimiter)
        .groupBy(win.alias("w"), "word")
        .agg(F.sum(F.lit(1)).cast("long").alias("cnt"))
        .select(F.col("w.end").alias("window_end"), "word", "cnt")
    )


def incremental_window_word_count(
    lines: DataFrame, length: str, step: str, origin: str = TEXT_ORIGIN, delimiter: str = " "
) -> DataFrame:
    """Sliding word counts maintained by adding the entering pane and subtracting the leaving one.

    A pane p adds its count at window index p and removes it at p + L/S; the
    running sum of these changes per word, in window order, is the window's
    total. A total holds until the word's next change, so each positive total
    is spread over the windows up to that change; totals that fall to zero are
    dropped. A word's ordered rows number at most two per pane it occurs in.
    """
    n = panes_per_window(length, step)
    panes = pane_counts(words(lines, delimiter), "arrival_ts", ["word"], step, origin)
    changes = (
        panes.select("word", F.col("_pane").alias("_e"), F.col("cnt").alias("_d"))
        .unionByName(panes.select("word", (F.col("_pane") + n).alias("_e"), (-F.col("cnt")).alias("_d")))
        .groupBy("word", "_e")
        .agg(F.sum("_d").alias("_d"))
    )
    w = Window.partitionBy("word").orderBy("_e")
    totals = (
        changes.withColumn("cnt", F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_next", F.lead("_e").over(w))
        .where(F.col("cnt") > 0)
    )
    spread = totals.withColumn("_end", F.explode(F.sequence(F.col("_e"), F.col("_next") - 1)))
    return spread.select(
        window_end_micros(F.col("_end"), origin, step).alias("window_end"), "word", F.col("cnt").cast("long")
    )


def top_words_per_window(window_counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent words per window: count descending, then word in byte order."""
    ranked = top_k_per_group(window_counts, ["window_end"], [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select("window_end", F.col("rank").cast("int"), "word", "cnt")


def frequent_words(lines: DataFrame, support: float = 0.001, delimiter: str = " ", tracked: int = 100_000) -> DataFrame:
    """Words making up about ``support`` of all tokens or more, with estimated counts.

    One pass fills a frequent-items sketch of at most ``tracked`` words for each task
    and merges them; the vocabulary is never shuffled. Counts are off by at most
    about 3.5 / ``tracked`` of all tokens. Words with less than half the support never appear,
    and those with all of it always do.
    """
    least = 0.75 * support
    most = int(1 / least) + 2
    top = F.expr(f"approx_top_k(word, {most}, {tracked})")
    summary = words(lines, delimiter, keep=()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return summary.select("n", F.inline("top")).where(F.col("count") >= least * F.col("n")).select(F.col("item").alias("word"), F.col("count").alias("cnt_est"))


def distinct_words_per_window(
    lines: DataFrame, length: str = "6 seconds", origin: str = TEXT_ORIGIN, rsd: float = 0.01,
    delimiter: str = " ",
) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per tumbling window."""
    w = words(lines, delimiter).withColumn("_pane", interval_index("arrival_ts", origin, length))
    return w.groupBy("_pane").agg(F.approx_count_distinct("word", rsd=rsd).cast("double").alias("words_est")).select(
        window_end_micros(F.col("_pane"), origin, length).alias("window_end"), "words_est"
    )


def trending_words(counts: DataFrame, base: int = 6, k: int = 10, step: str = "10 minutes") -> DataFrame:
    """The ``k`` words of each window whose share of all words rose most over the ``base`` windows before it.

    ``counts`` has ``cnt`` of each ``window_end`` and ``word``, in windows that follow one
    another every ``step``. Shares of a window have the same totals, so they are compared in whole numbers.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(base))).alias("later")
    spread = counts.select("window_end", "word", "cnt", later)
    end = F.timestamp_micros(F.unix_micros("window_end") + F.col("later").cast("long") * parse_duration_micros(step))
    now = F.sum(F.when(F.col("later") == 0, F.col("cnt")).otherwise(0))
    before = F.sum(F.when(F.col("later") > 0, F.col("cnt")).otherwise(0))
    words_ = spread.groupBy(end.alias("window_end"), "word").agg(now.alias("cnt"), before.alias("base_cnt"))
    sizes = counts.groupBy("window_end").agg(F.sum("cnt").alias("cnt")).select("window_end", "cnt", later)
    sizes = sizes.groupBy(end.alias("window_end")).agg(now.alias("total"), before.alias("base_total")).where("total > 0 and base_total > 0")
    rise = F.col("cnt").cast("decimal(19,0)") * F.col("base_total") - F.col("base_cnt").cast("decimal(19,0)") * F.col("total")
    risen = words_.where("cnt > 0").join(sizes, "window_end").withColumn("rise", rise).where("rise > 0")
    return top_k_per_group(risen, ["window_end"], [F.col("rise").desc(), F.col("word")], k).select(
        "window_end", "rank", "word", "cnt", (F.col("cnt") / F.col("total")).alias("share"), (F.col("base_cnt") / F.col("base_total")).alias("base_share")
    )
