"""Quality rules judged by host.

Every text is measured and held against a few rules. A single failure says
little where a rule misfires, so failures are summed per host (the site or
source of a document) and each host's failure rates are shrunk towards the rates
of all hosts. A host where a rule hardly ever fails is trusted on it; a host where
most documents fail is blocked; anywhere else the rule decides document by
document.

All measures are column expressions, and only counts per host are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.llm.text import SEPARATORS
from ferrolink.session import materialize

SYMBOLS = "#*$%&|<>"
#: Words of a window, a power of two.
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Shares above which a text fails a rule: symbols per word, repeated lines per line, characters per word.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "dup_lines": "n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
    "base": "base_failed",
}
#: Shrunk failure rate under which a host is trusted on a rule, and over which it is blocked.
TRUSTED_RATE = 0.005
BLOCKED_RATE = 0.6


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur twice or more.

    Windows are compared by 64-bit hash, built from pairs, then pairs of pairs and
    so on. Equal ones lie side by side after a sort, so a long text costs little
    more per word than a short one.
    """

    def doubled(width: int):
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + width)))

    def in_order(hashes: Column) -> Column:
        # The last places have no whole window behind them.
        whole = F.filter(hashes, lambda h, i: i <= F.size(hashes) - WINDOW_WORDS)
        return F.sort_array(F.transform(whole, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(windows: Column) -> Column:
        def met(w: Column, i: Column) -> Column:
            before, after = F.get(windows, i - 1)["h"], F.get(windows, i + 1)["h"]
            return F.coalesce(before == w["h"], F.lit(False)) | F.coalesce(after == w["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(windows, met), lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        window = F.lit(WINDOW_WORDS)
        steps = F.transform(starts, lambda s, i: F.least(window, F.coalesce(F.get(starts, i + 1) - s, window)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    width = 1
    while width < WINDOW_WORDS:
        words = _let(words, doubled(width))
        width *= 2
    return _let(_let(_let(words, in_order), twice), covered)


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its word counts and ``base_failed``; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SEPARATORS[1:], text)
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SEPARATORS) != "")
    measured = docs.withColumns({"__words": F.filter(F.split(spaced, " "), lambda w: w != ""), "__lines": lines})
    measured = measured.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("long"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("__words")),
        }
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return measured.drop("__words", "__lines").withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)


def host_rates(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """Per host and rule the failure rate, shrunk by a beta prior fitted to all hosts.

    The prior has the mean and spread of the hosts' rates (method of moments), so
    a host with few documents stays near the common rate.
    """
    counts = measured.groupBy(F.col(host_col).alias("__host")).agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items())
    )
    counts = materialize(counts, "host_failures")
    moments = []
    for name in RULES:
        rate = F.col(name) / F.col("n")
        mean = F.sum(name) / F.sum("n")
        # Spread between hosts beyond what their document numbers explain.
        noise = F.avg(1 / F.col("n"))
        spread = F.coalesce(F.var_samp(rate), F.lit(0.0))
        common = mean * (1 - mean)
        between = F.greatest(spread - common * noise, common * 1e-4, F.lit(1e-9))
        strength = F.greatest(common / between - 1, F.lit(1.0))
        moments += [mean.alias(f"{name}_mean"), strength.alias(f"{name}_strength")]
    prior = counts.agg(*moments)
    shrunk = [
        ((F.col(r) + F.col(f"{r}_mean") * F.col(f"{r}_strength")) / (F.col("n") + F.col(f"{r}_strength"))).alias(f"{r}_rate")
        for r in RULES
    ]
    return counts.join(F.broadcast(prior)).select("__host", *shrunk)


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    ``kept`` is false if the text fails the base rule, if its host is blocked, or
    if it fails a rule on which its host is not trusted. Documents without a host
    count as one host. Every row stays, repeated rows too; input columns named like
    a measure are replaced. An empty table gives an empty result.
    """
    measured = materialize(measure(docs, text_col), "text_measures")
    rates = materialize(host_rates(measured, host_col), "host_rates")
    fails = [F.expr(rule) & (F.col(f"{name}_rate") >= TRUSTED_RATE) for name, rule in RULES.items()]
    blocked = [F.col(f"{name}_rate") > BLOCKED_RATE for name in RULES]
    verdict = ~(F.col("base_failed") | reduce(or_, fails + blocked))
    judged = measured.join(rates, measured[host_col].eqNullSafe(rates["__host"]), "left").withColumn("kept", verdict)
    return judged.drop("__host", *(f"{r}_rate" for r in RULES))
