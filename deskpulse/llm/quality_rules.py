"""Judge documents by simple text rules, and by the hosts they come from.

Every document is measured first: words, symbols, repeated lines and repeated
three-word windows. A document that breaks a rule fails. A host whose documents
fail far more often than not takes its other documents with it. As small hosts
have noisy failure rates, each rate is shrunk towards the rate of all hosts by
a beta prior that is fitted to the spread of the rates.

Only built-in functions are used; a document's words never leave its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.plans.storage import staged

_SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the measures of every document's text (null: empty).

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line.
    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in the text, their first occurrence included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(*keep, text.alias("_text"))
    solid = F.translate("_text", T.BLANKS, "")
    with_word = F.filter(F.split("_text", "\n", -1), lambda line: F.length(F.btrim(line, F.lit(T.BLANKS))) > 0)
    parts = base.select(
        *keep,
        F.filter(F.split("_text", r"[\x20\x09-\x0D]+", -1), lambda w: w != "").alias("_words"),
        F.length(solid).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        with_word.alias("_lines"),
    )
    windows = F.when(
        F.size("_words") >= 3,
        F.transform(
            F.sequence(F.lit(1), F.size("_words") - 2),
            lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = parts.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    # texts without any repeated window are done; the others sort their windows
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    sorted_windows = hashed.withColumn("_sorted", placed)
    same = lambda e, j: F.coalesce(e["h"] == F.get("_sorted", j)["h"], F.lit(False))
    starts = F.array_sort(
        F.transform(F.filter("_sorted", lambda e, j: same(e, j - 1) | same(e, j + 1)), lambda e: e["i"])
    )
    found = sorted_windows.drop("_windows").withColumn("_starts", starts).drop("_sorted")
    covered = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(3), F.coalesce(F.get("_starts", j + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return found.select(*keep, *MEASURES[:4], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def host_verdicts(judged: DataFrame, host: str, failed: str, max_rate: float) -> DataFrame:
    """Hosts and their shrunk failure rates: ``host, host_rate, host_failed``.

    The beta prior has the mean of all documents and the spread of the hosts'
    rates beyond what their sizes explain. With one host, or rates that differ
    no more than chance, the prior has the weight of all documents of a mean
    host. A null host is a host of its own.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col(failed).cast("double")).alias("k")
    )
    # moments of the rates, weighted by size: one row whatever the number of hosts
    s = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("n").alias("n"),
        F.sum("k").alias("k"),
        F.sum(F.col("k") * F.col("k") / F.col("n")).alias("kk"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
    ).first()
    mean, weight = 0.5, 1.0
    if s.n:
        mean = s.k / s.n
        within = mean * (1 - mean)
        spread = s.kk - s.n * mean * mean - (s.hosts - 1) * within
        room = s.n - s.nn / s.n - (s.hosts - 1)
        between = spread / room if room > 0 else 0.0
        weight = within / between - 1 if between > 0 else s.n / s.hosts
        weight = max(weight, 1e-6)
    rate = (F.col("k") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.select("host", rate.alias("host_rate"), (rate > max_rate).alias("host_failed"))


def judge(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.9,
) -> DataFrame:
    """Every document's measures and verdict, keyed by ``doc_id, text_hash``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of the words in repeated windows.
    ``kept``: false if that holds, or if the shrunk failure rate of the
    document's host is over ``max_host_rate``. The default spares the good
    documents of a host unless at most one in ten of its documents is good.
    """
    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.col(host).cast("string").alias("host"),
        "text",
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = staged(measure(named, ["doc_id", "text_hash", "host"]).withColumn("base_failed", failed), "quality")
    hosts = host_verdicts(judged, "host", "base_failed", max_host_rate).alias("h")
    joined = judged.alias("d").join(hosts, F.col("d.host").eqNullSafe(F.col("h.host")), "left")
    return joined.select("d.*", "h.host_rate", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))


def drop_failed(docs: DataFrame, **rules) -> DataFrame:
    """The documents, all columns, that pass :func:`judge`."""
    verdicts = judge(docs, **rules).select("doc_id", "text_hash", "kept").distinct()
    rows = T.join_to_rows(docs, verdicts)
    return rows.filter("kept").select("row.*")


def quality_rules(spark, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(T.read_documents(spark, folder))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_rate")
