"""Quality rules for documents, and the verdict on the host that they come from.

Rules look at one text at a time. How often a host breaks them tells more than
one text can: a host's failure rate is drawn towards the rate of all hosts by
a beta prior fitted to the hosts themselves, so that a host with three texts
isn't condemned for one bad one. Documents of a host that mostly fails are
dropped together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.tables import broadcast_if_small, let, stored
from tabloom.llm.windows import split_words, window_hashes

SYMBOLS = r"[#*$%&|<>]+"


def _repeated_words(words: Column, window: int) -> Column:
    """Words under windows of ``window`` words that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(order, lambda s: F.filter(s, lambda x, j: (x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h)))
        places = F.array_sort(F.transform(twice, lambda x: x.i))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, x: total + x))

    return let(window_hashes(words, window), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_measures(text: Column, window: int = 8) -> Column:
    """The measures that the rules use, as one struct.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in windows that occur again in the text, the
    first occurrence included). A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))

    def lines(all_lines: Column) -> Column:
        return F.size(all_lines) - F.size(F.array_distinct(all_lines))

    return let(split_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lines).cast("long").alias("n_dup_lines"),
        _repeated_words(words, window).cast("long").alias("n_repeat_words")))


def host_rates(judged: DataFrame, host_col: str, rules: list[str]) -> DataFrame:
    """Per host: documents, failures of each rule, and each rule's shrunk failure rate.

    The prior's strength is fitted by moments: of the spread of the hosts' own
    rates, the part that chance gives to hosts of their sizes is taken off
    first. If nothing is left, all documents together say what a host's rate is.
    """
    hosts = stored(judged.groupBy(host_col).agg(
        F.count("*").alias("n_docs"), *[F.sum(F.col(r).cast("long")).alias(f"{r}_n") for r in rules]))
    share = {r: F.col(f"{r}_n") / F.col("n_docs") for r in rules}
    fit = hosts.agg(F.sum("n_docs").alias("all"), F.avg(1 / F.col("n_docs")).alias("chance"),
                    *[F.avg(share[r]).alias(f"{r}_m") for r in rules], *[F.var_pop(share[r]).alias(f"{r}_v") for r in rules]).first()
    for r in rules:
        mean, most = fit[f"{r}_m"] or 0.0, float(fit["all"] or 1)
        spread = (fit[f"{r}_v"] or 0.0) - mean * (1 - mean) * (fit["chance"] or 0.0)
        weight = min(max(mean * (1 - mean) / spread - 1, 1.0), most) if spread > 0 else most
        hosts = hosts.withColumn(f"{r}_rate", (F.col(f"{r}_n") + mean * weight) / (F.col("n_docs") + weight))
    return hosts


def judge_quality(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", host_col: str = "source",
                  min_words: int = 20, max_repeated: float = 0.3, max_host_rate: float = 0.5) -> DataFrame:
    """One row per document: id, host, measures, ``too_short``, ``repetitive``, ``base_failed``, ``host_rate``, ``kept``.

    A document fails by itself if it has fewer than ``min_words`` words, or if
    more than ``max_repeated`` of its words repeat. A document that doesn't is
    dropped if its host's shrunk rate of any rule is above ``max_host_rate``.

    A null text counts as empty and fails. Documents without a host have no
    host verdict. Repeated rows are judged each. Other columns are left out;
    join the result back by id.
    """
    percent = round(100 * max_repeated)
    judged = stored(df.select(F.col(id_col), F.col(host_col), text_measures(F.col(text_col)).alias("_m"))
                    .select(id_col, host_col, "_m.*")
                    .withColumn("too_short", F.col("n_words") < min_words)
                    .withColumn("repetitive", 100 * F.col("n_repeat_words") > percent * F.col("n_words"))
                    .withColumn("base_failed", F.col("too_short") | F.col("repetitive")))
    rules = ["too_short", "repetitive"]
    rates = host_rates(judged.where(F.col(host_col).isNotNull()), host_col, rules)
    verdicts = stored(rates.select(host_col, F.greatest(*[f"{r}_rate" for r in rules]).alias("host_rate")))
    return judged.join(broadcast_if_small(verdicts), host_col, "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate))
