"""Quality rules that judge a document together with the record of its host.

Some rules hold everywhere: a document with too few words or mostly repeated
phrases is rejected.  Softer rules (many symbols, repeated lines, odd word
lengths) have two limits.  Beyond the strict limit a document is rejected on
any host.  Beyond the lenient one it is rejected only where its host breaks
that rule habitually: failures are counted per host, and each host's rate is
shrunk towards the rate of all hosts with a beta prior fitted to them, so a
host with few documents isn't judged by chance.  A document that breaks no
rule stays, whatever its host.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medintake.sources.tables import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Shrunk failure rate from which a host counts as habitually breaking a rule.
HOST_LIMIT = 0.3

#: Hosts up to this number are sent to every task; beyond it the verdicts are joined by a shuffle.
BROADCAST_HOSTS = 100_000


def _rules() -> dict[str, tuple[Column, Column]]:
    """Each soft rule: beyond the lenient limit, beyond the strict limit."""
    symbols = F.col("n_symbols") / F.greatest(F.col("n_words"), F.lit(1))
    repeated = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": (symbols > 0.1, symbols > 0.5),
        "lines": (repeated > 0.3, repeated > 0.6),
        "length": ((length < 2.5) | (length > 15), (length < 1.5) | (length > 40)),
    }


def with_counts(docs: DataFrame) -> DataFrame:
    """Add what the soft rules need, and the list of words, to each row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    listed = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    return listed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    ).drop("_lines")


def with_repeated_words(rows: DataFrame, width: int = 3) -> DataFrame:
    """Replace ``_words`` by ``n_repeat_words``: words within ``width``-word windows that occur twice or more.

    Windows are compared by 64-bit hash.  Equal ones become neighbours when
    sorted, which keeps very long texts at ``n log n``.
    """
    starts = F.when(F.size("_words") >= width, F.sequence(F.lit(0), F.size("_words") - width)).otherwise(
        F.array().cast("array<int>")
    )
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(width)])
    rows = rows.withColumn("_windows", F.transform(starts, window))
    ordered = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    rows = rows.withColumn("_ordered", ordered).drop("_windows", "_words")
    repeated = F.filter(
        "_ordered",
        lambda x, j: F.coalesce(F.get("_ordered", j - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_ordered", j + 1)["h"] == x["h"], F.lit(False)),
    )
    rows = rows.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("_ordered")
    covered = F.aggregate(
        "_repeated",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda seen, i: F.struct(
            (i + width).alias("end"), (seen["total"] + i + width - F.greatest(seen["end"], i)).alias("total")
        ),
        lambda seen: seen["total"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_repeated")


def host_verdicts(docs: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """One row per ``host``: an array ``_bad_rules`` of the rules it breaks habitually."""
    rules = _rules()
    counts = with_counts(docs.select("text", F.col("source").alias("host")))
    hosts = counts.groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(soft.cast("long")).alias(rule) for rule, (soft, _) in rules.items()]
    )
    failures = hosts.select(
        "host",
        "n",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in rules])).alias("f"),
    ).select("host", "n", "f.rule", "f.failed")
    rate = F.sum("failed") / F.sum("n")
    spread = F.greatest(F.var_pop(F.col("failed") / F.col("n")), F.lit(1e-9))
    prior = failures.groupBy("rule").agg(
        rate.alias("mean"), F.greatest(rate * (1 - rate) / spread - 1, F.lit(1.0)).alias("strength")
    )
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return (
        failures.join(F.broadcast(prior), "rule")  # a row for each rule
        .groupBy("host")
        .agg(F.collect_list(F.when(shrunk > limit, F.col("rule"))).alias("_bad_rules"))
    )


def judge(docs: DataFrame, limit: float = HOST_LIMIT, broadcast_hosts: int = BROADCAST_HOSTS) -> DataFrame:
    """Every row of ``docs (text, source, ...)`` with its counts, ``base_failed`` and ``kept``.

    Adds ``n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words, base_failed, kept``; columns of ``docs`` under these names
    are replaced; working columns have names like ``_words``.  A null text has
    no words and fails.  Rows without a source form a host of their own.  Equal
    rows get equal verdicts, and an empty table gives an empty result.
    """
    verdicts = materialize(host_verdicts(docs, limit).withColumnRenamed("host", "_host"), "host-verdicts")
    if verdicts.limit(broadcast_hosts + 1).count() <= broadcast_hosts:
        verdicts = F.broadcast(verdicts)
    known = docs.drop("_bad_rules").join(verdicts, F.col("source").eqNullSafe(F.col("_host")), "left").drop("_host")
    rows = with_repeated_words(with_counts(known))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    broken = reduce(
        lambda a, b: a | b,
        [strict | (soft & F.array_contains("_bad_rules", rule)) for rule, (soft, strict) in _rules().items()],
    )
    return rows.withColumn("base_failed", base).withColumn("kept", ~base & ~broken).drop("_bad_rules")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    inner = docs.select(F.struct(*docs.columns).alias("_row"), "text", "source")
    # The row number keeps the filter above the counts; below them Spark would work them out for every use.
    judged = judge(inner).withColumn("_at", F.monotonically_increasing_id())
    return judged.filter("kept AND _at >= 0").select("_row.*")
