"""Document-level quality rules and host-level quality filtering.

A host that mostly serves low-quality pages also serves some that the rules miss. Its failure rate
therefore applies to all its documents. The rate is shrunk towards the mean across hosts, so that
a few bad pages do not get a small host rejected. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    WORD_PATTERN,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
    words,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.storage.scratch import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
# Bounds on the prior's strength, as an equivalent number of documents.
_MIN_PRIOR_STRENGTH = 2
_MAX_PRIOR_STRENGTH = 1000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. The first two are the base rules."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50


def with_signals(
    documents: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality signals and rule failure flags for each text.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``.
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and duplicates of an earlier one.
    - ``n_repeat_words``: the words in any five-word window that occurs twice or more. Windows are
      compared by 64-bit hashes.
    - ``base_failed`` and ``failed``: whether any base rule fails, and whether any rule fails.

    Null text is treated as empty: all its signals are 0 and it fails the minimum word count.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(
            let(F.col("words"), _window_hashes), _count_words_in_repeated_windows
        ),
    }

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    is_short = F.col("n_words") < rules.min_words
    is_repetitive = exceeds_percent(
        "n_repeat_words", rules.max_repeat_word_percent, "n_words"
    )
    has_excess_symbols = exceeds_percent(
        "n_symbols", rules.max_symbols_per_100_words, "n_words"
    )
    has_excess_dup_lines = exceeds_percent(
        "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
    )
    signals_df = (
        pack_columns(documents, text=text_or_empty(text_col))
        .withColumns({"words": words("text"), "lines": lines})
        .withColumns({name: value.cast("bigint") for name, value in signals.items()})
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn(
            "failed", F.col("base_failed") | has_excess_symbols | has_excess_dup_lines
        )
    )
    return unpack_columns(signals_df, *signals, "base_failed", "failed")


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Evaluate each non-null ``host`` from the ``failed`` flags of its documents.

    Returns its ``documents``, ``failures``, ``host_failure_rate`` and ``host_rejected``. The rate
    is the posterior mean under a beta prior fitted to all hosts. A host is rejected if its rate
    exceeds ``max_failure_rate`` and is more than two standard deviations above the prior mean, so
    no host is rejected in a uniformly low-quality corpus.
    """
    hosts = materialize(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = _estimate_beta_prior(hosts)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > max_failure_rate) & (rate - 2 * stddev > prior_mean)
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": is_rejected})


def with_verdicts(
    signals_df: DataFrame,
    host_col: Column | str = "source",
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to the output of ``with_signals``.

    A document is kept if it passes all rules and its host is not rejected. With a null host, only
    the rules apply and the rate is null. Duplicate rows are each counted. For web pages, pass
    ``columns.extract_host("url")``. The input is materialized, so drop unneeded columns first.
    """
    host_col = F.col(host_col) if isinstance(host_col, str) else host_col
    materialized = materialize(
        pack_columns(signals_df, host=host_col, failed=F.col("failed"))
    )
    host_verdicts = broadcast_if_small(evaluate_hosts(materialized, max_failure_rate))
    flagged = (
        materialized.join(host_verdicts, "host", "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))
    )
    return unpack_columns(flagged, "host_failure_rate", "host_rejected", "kept")


def drop_low_quality_documents(
    documents: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that ``with_verdicts`` keeps, with their original columns unchanged."""
    signals_df = with_signals(
        pack_columns(documents, text=F.col(text_col), host=F.col(host_col)), rules=rules
    )
    # Null out the payload of failed documents; only their host is still needed.
    row = F.when(~F.col("failed"), F.col("row")).alias("row")
    flagged = with_verdicts(signals_df.select(row, "host", "failed"), "host")
    return unpack_columns(flagged.filter("kept"))


def _window_hashes(text_words: Column) -> Column:
    first_words = F.slice(
        text_words, 1, F.greatest(F.size(text_words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, start: F.xxhash64(
            word, *(text_words[start + i] for i in range(1, _WINDOW_WORDS))
        ),
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    def count_covered_words(sorted_windows: Column) -> Column:
        repeated = F.filter(
            sorted_windows,
            lambda window, i: (window["hash"] == F.get(sorted_windows, i - 1)["hash"])
            | (window["hash"] == F.get(sorted_windows, i + 1)["hash"]),
        )
        positions = F.transform(
            repeated["at"], lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    windows = F.transform(
        hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("at"))
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_repeats, let(F.sort_array(windows), count_covered_words)
    ).otherwise(0)


def _estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate mean and strength (alpha + beta) by the method of moments, weighting hosts equally.

    Rates vary because of sampling noise and real differences between hosts. The smaller the
    between-host variance, the stronger the prior.
    """
    rate = F.col("failures") / F.col("documents")
    moments = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents")))
    mean, variance, mean_inverse_count = moments.first()
    if not variance or mean_inverse_count == 1:
        return mean or 0.0, _MAX_PRIOR_STRENGTH
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return mean, max(
        1 / max(correlation, 1 / (_MAX_PRIOR_STRENGTH + 1)) - 1, _MIN_PRIOR_STRENGTH
    )
