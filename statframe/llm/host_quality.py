"""Quality rules for documents, with a verdict on each host from all its documents.

Rules on a single text catch junk but miss a bad host's better pages.  So the
failures of all rules are counted per host, and each host's failure rate is
shrunk towards the usual rate with a beta prior that is fitted to the hosts
themselves: a host with few documents is judged mostly by the prior, one with many by its
own record.  Documents of hosts whose rate is too high go as well.

Everything here is SQL functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.stages import kept
from statframe.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOL_PERCENT = 5
MAX_DUPLICATE_LINE_PERCENT = 30
#: A host is dropped when more than this share of its documents fails, after shrinkage.
MAX_HOST_RATE = 0.5


def _repeated_words(words: str) -> Column:
    """Words under windows of five words that stand in the text twice or more.

    Most texts repeat no window, and a set of window hashes shows that; only
    others have their windows sorted to find which.
    """
    return F.expr(f"""
        case when size({words}) < {WINDOW} or size(array_distinct(windows)) = size(windows) then 0L
        else aggregate(
            array_sort(transform(
                filter(
                    transform(sequence(1, size(windows)), i -> struct(sorted[i - 1].h as h, sorted[i - 1].at as at,
                        (i > 1 and sorted[i - 1].h = sorted[greatest(i - 2, 0)].h)
                        or (i < size(windows) and sorted[i - 1].h = sorted[least(i, size(windows) - 1)].h) as twice)),
                    x -> x.twice),
                x -> x.at)),
            struct(0L as n, -{WINDOW} as last),
            (a, at) -> struct(a.n + least({WINDOW}, at - a.last) as n, at as last),
            a -> a.n) end""")


def text_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select(*keep, text.alias("text")).withColumn(
        "words", F.expr(f"filter(split(text, '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+'), w -> w <> '')"))
    measured = measured.withColumn("windows", F.expr(
        f"case when size(words) < {WINDOW} then array() "
        f"else transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))) end"))
    measured = measured.withColumn("sorted", F.expr(
        "case when size(array_distinct(windows)) = size(windows) then null "
        "else array_sort(transform(windows, (h, i) -> struct(h as h, i as at))) end"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return measured.withColumn("lines", lines).select(
        *keep, F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"), _repeated_words("words").cast("long").alias("n_repeat_words"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """(host, n_docs, n_failed, rate): the share of failing documents, shrunk by an empirical beta prior.

    The prior has the mean and the spread that the hosts' rates show beyond
    chance.  With one host, or hosts that all agree, the prior outweighs them.
    """
    by_host = measured.groupBy(host).agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    all_docs = by_host.agg(F.count("*").alias("hosts"), (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.sum("n_docs").alias("docs"),
                           F.sum(F.col("n_docs") * F.col("n_docs")).alias("squares"), F.sum(F.col("n_docs") * rate * rate).alias("spread"))
    mean = F.col("mean")
    chance = mean * (1 - mean)
    between = (F.col("spread") - F.col("docs") * mean * mean - (F.col("hosts") - 1) * chance) / (
        F.col("docs") - F.col("squares") / F.col("docs"))
    weight = F.when(between > 1e-9, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(1e6)
    prior = all_docs.select(F.coalesce(mean, F.lit(0.0)).alias("mean"), F.coalesce(weight, F.lit(1e6)).alias("weight")).first()
    alpha = prior["mean"] * prior["weight"]
    return by_host.withColumn("rate", (F.col("n_failed") + alpha) / (F.col("n_docs") + prior["weight"]))


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdicts for every row of ``docs`` (doc_id, text and the column ``host``).

    ``base_failed``: fewer than 10 words, or over 20 % of them in repeated
    windows.  ``failed`` adds the rules on symbols and repeated lines.  ``kept``
    is false for documents that fail a base rule and for all of a host whose
    shrunk failure rate is over one half.  A null text is empty; rows without a
    host form one host; repeated rows count each.
    """
    keep = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).alias("host"), "text")
    measured = text_measures(keep, "doc_id", "host")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed = (F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
              | (100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines")))
    measured = kept(measured.withColumn("base_failed", base).withColumn("failed", failed), "measures")
    bad = host_rates(measured, "host").select(F.col("host").alias("known"), F.col("rate").alias("host_rate"))
    joined = measured.join(bad, F.col("host").eqNullSafe(F.col("known")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("host_rate") <= MAX_HOST_RATE)).alias("kept"), "failed", "host_rate")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of all documents, by their source."""
    return quality_verdicts(read_table(spark, folder, "documents"))
