"""Rule-based quality filtering for documents and their source hosts.

If most of a host's pages fail the rules, even its passing pages are likely to be low quality. Failure rates are noisy
for hosts with few documents, so each host's rate is shrunk towards a beta prior fitted across all hosts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_parse_url,
    when,
)

from tripleweave.llm.common.columns import (
    document_key,
    index_range,
    text_or_empty,
    words,
)
from tripleweave.storage.scratch import Saved, materialize

# Failure conditions, as SQL predicates over the columns of text_signals().
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "n_symbols > 0.25 * n_words",
    "repeated_lines": "n_dup_lines > 0.7 * n_lines",
}
SYMBOLS = "#*$%&|<>"

# Lower and upper bounds on the prior's effective sample size in documents, regardless of between-host variance.
_PRIOR_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class HostPolicy:
    """A host is rejected if its smoothed failure rate, minus ``margin`` standard deviations, exceeds both
    ``max_failure_rate`` and the mean failure rate across hosts."""

    max_failure_rate: float = 0.5
    margin: float = 2.0


def evaluate_document_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    policy: HostPolicy = HostPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Apply ``rules`` to every document and ``policy`` to every host; ``host_column`` holds host names or URLs.

    Returns one row per input row: the id, the columns of :func:`text_signals`, ``failed_rules``, ``host``,
    ``host_failure_rate``, ``host_rejected``, ``kept`` (no rule failed and the host is not rejected) and ``doc_key``.

    Null text is treated as empty, and texts are never truncated. Documents without a host are evaluated on the
    rules only. Duplicate rows are counted separately, ids may be null, and a rate equal to a threshold passes. Other
    columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        document_key(id_column, text_column),
        _extract_host(host_column),
        text_or_empty(text_column).alias("text"),
    )
    failed_rules = array_compact(
        array(*(when(expr(condition), name) for name, condition in rules.items()))
    )
    signals = materialize(text_signals(texts)).withColumn(
        "failed_rules", failed_rules.cast("array<string>")
    )
    host_quality = Saved(
        evaluate_host_quality(
            signals.select("host", expr("size(failed_rules) > 0 AS failed")), policy
        )
    )
    return (
        signals.join(host_quality.broadcast_if_small(), "host", "left")
        .fillna({"host_rejected": False})
        .select(
            col("doc_key.id").alias(id_column),
            *signals.drop("doc_key", "host").columns,
            "host",
            "host_failure_rate",
            "host_rejected",
            expr("size(failed_rules) = 0 AND NOT host_rejected AS kept"),
            "doc_key",
        )
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    policy: HostPolicy = HostPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the rows that :func:`evaluate_document_quality` marks as ``kept``, with all their original columns."""
    doc_quality = evaluate_document_quality(
        docs,
        rules,
        policy,
        id_column=id_column,
        text_column=text_column,
        host_column=host_column,
    )
    rejected_keys = Saved(
        doc_quality.filter("NOT kept")
        .select(struct("doc_key", "host").alias("key"))
        .distinct()
    )
    join_key = struct(document_key(id_column, text_column), _extract_host(host_column))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("document"))
    return keyed_docs.join(
        rejected_keys.broadcast_if_small(), "key", "left_anti"
    ).select("document.*")


def text_signals(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the quality signals used by the rules. Words are split on ASCII whitespace.

    The signals are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``),
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words
    covered by a trigram that occurs more than once in the text). All are computed per row, without a shuffle.
    """
    passthrough_columns = texts.drop("text").columns
    trigram_count = greatest(size("words") - 2, lit(0))
    shifted_words = [
        F.slice("words", shift + 1, trigram_count).alias(name)
        for shift, name in enumerate("abc")
    ]
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))

    # Sorting makes duplicate trigrams adjacent; each matching pair contributes six word positions.
    trigrams_match_sql = " AND ".join(
        f"windows[i].{name} = windows[i + 1].{name}" for name in "cba"
    )
    pair_positions_sql = ", ".join(
        f"windows[i + {pair_offset}].start + {shift}"
        for pair_offset in (0, 1)
        for shift in range(3)
    )
    repeated_positions_sql = f"array_distinct(flatten(transform(filter(pairs, i -> {trigrams_match_sql}), i -> array({pair_positions_sql}))))"
    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(expr(repeated_positions_sql)),
    }
    return (
        texts.withColumns({"words": words(col("text")), "lines": lines})
        .withColumn(
            "windows",
            sort_array(
                arrays_zip(*shifted_words, index_range(trigram_count).alias("start"))
            ),
        )
        .withColumn("pairs", index_range(trigram_count - 1))
        .select(
            *passthrough_columns,
            *(signal.cast("long").alias(name) for name, signal in signals.items()),
        )
    )


def evaluate_host_quality(
    rule_results: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Aggregate per-document ``host, failed`` rows by host and apply ``policy``.

    Returns ``host, n_docs, n_failed, host_failure_rate, host_rejected``.
    """
    host_counts = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    posterior_strength = col("n_docs") + prior_strength
    posterior_mean = (
        col("n_failed") + prior_mean * prior_strength
    ) / posterior_strength
    lower_bound = posterior_mean - policy.margin * sqrt(
        posterior_mean * (1 - posterior_mean) / (posterior_strength + 1)
    )
    exceeds_prior_mean = col("n_failed") > prior_mean * col("n_docs")
    is_rejected = exceeds_prior_mean & (
        lower_bound > max(policy.max_failure_rate, prior_mean)
    )
    return host_counts.withColumns(
        {"host_failure_rate": posterior_mean, "host_rejected": is_rejected}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return its mean and strength (alpha + beta).

    Hosts are weighted equally so that a very large host cannot dominate the prior. Sampling variance is first
    subtracted from the variance of the observed rates.
    """
    mean, variance, sampling_noise = host_counts.selectExpr(
        "avg(n_failed / n_docs)", "var_pop(n_failed / n_docs)", "avg(1 / n_docs)"
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def _extract_host(host_column: str) -> Column:
    host_or_url = col(host_column).cast("string")
    hostname = coalesce(
        when(host_or_url.contains("://"), try_parse_url(host_or_url, lit("HOST"))),
        host_or_url,
    )
    return regexp_replace(lower(hostname), r"^www\.", "").alias("host")
