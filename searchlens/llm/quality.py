"""Quality filters with cutoffs calibrated on labelled documents to bound the false rejection rate.

Each rule has a fixed grid of cutoffs from lenient to strict, and level ``n`` applies every rule at
its n-th cutoff. The grids do not depend on the labels, so all labelled documents serve as the
holdout set. Within each stratum, levels are tested in order with an exact binomial test, and the
significance level is split evenly across strata (Bonferroni correction). Each rule then uses its
best cutoff up to the last level that passed. These cutoffs reject a subset of the documents that
level rejects, so its guarantee still holds. See Angelopoulos et al., "Learn then Test" (2021).

This module uses only native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from searchlens.llm import binomial
from searchlens.llm.frames import column, join_lookup, materialize, select_texts
from searchlens.llm.text import WORD_PATTERN, build_window_slices, extract_words

SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
LEVELS = 20

_ANY_RULE = -1


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``signal``, a SQL expression over the text signals, crosses a cutoff.

    Cutoffs are spaced geometrically from ``lenient`` to ``strict``, both positive. Decreasing
    cutoffs reject high values and increasing cutoffs reject low values. Nulls are never rejected.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def ladder(self) -> Column:
        ratio = self.strict / self.lenient
        return lit(
            [self.lenient * ratio ** (step / (LEVELS - 1)) for step in range(LEVELS)]
        )

    def rejects(self, cutoff: Column) -> Column:
        value = expr(self.signal)
        return value > cutoff if self.strict < self.lenient else value < cutoff

    def first_level(self) -> Column:
        """Return the first level that rejects a document, or ``LEVELS + 1`` if none does."""
        return LEVELS + 1 - size(F.filter(self.ladder(), self.rejects))


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 4.0, 0.1),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 10.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Compute text signals, calibrate cutoffs per stratum, and flag the documents to keep.

    Documents with fewer than 50 words, or over half their words in repeated n-grams, are always
    rejected. For the remaining good documents, the rejection rate is at most
    ``max_false_rejection`` in all strata simultaneously with confidence ``1 - error_chance``,
    provided that the labelled documents are a random sample of their stratum.

    Returns one row per input row: the ``compute_text_signals`` columns, ``failed_rules``, ``kept``
    and the stratum's ``risk_bound``. Null and empty texts have no words and are rejected. Null is
    its own stratum, and strata with too few labels to reach significance get no cutoffs. A positive
    label means good; null labels and null ids count as unlabelled, and an id with multiple labels
    is good if any is positive. Duplicate rows get the same result and count once in calibration.
    Empty input returns no rows. A value equal to a cutoff passes. Texts are never truncated, and
    other columns are ignored regardless of their names.
    """
    signals = materialize(compute_text_signals(docs, id_col, text_col, stratum_col))
    doc_labels = labels.groupBy(column(id_col).alias("doc_id")).agg(
        F.max(column(label_col).cast("double") > 0).alias("good")
    )
    holdout = (
        signals.where(~col("base_failed"))
        .join(doc_labels.dropna(), "doc_id")
        .distinct()
    )
    cutoffs = calibrate(holdout, rules, max_false_rejection, error_chance)
    return apply_cutoffs(signals, materialize(cutoffs), rules)


def compute_text_signals(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Compute full-text counts and the ``base_failed`` flag. No step is quadratic in text length."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        select_texts(
            docs, id_col, text_col, column(stratum_col).cast("string").alias("stratum")
        )
        .withColumn("words", extract_words(text))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("windows", _sorted_windows(words))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "lines", "windows")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def calibrate(
    holdout: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    error_chance: float,
) -> DataFrame:
    """Calibrate cutoffs on signals labelled by ``good``, returning one row per stratum.

    ``level`` is the strictest passing level or 0, ``risk_bound`` is the exact upper bound on its
    false rejection rate, and ``cutoffs`` maps each rule to its cutoff, or to null if disabled.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_chance < 1):
        raise ValueError(
            "max_false_rejection and error_chance must lie between 0 and 1"
        )
    strata = materialize(_count_rejections_by_level(holdout, rules))
    alpha_per_stratum = error_chance / max(strata.count(), 1)
    level, n_good = col("level"), col("n_good")

    def passes_risk_test(candidate_level: Column) -> Column:
        false_rejections = _count_rejected(_ANY_RULE, candidate_level, "good")
        return binomial.is_significantly_below(
            false_rejections, n_good, lit(max_false_rejection), alpha_per_stratum
        )

    # Rejections never decrease with the level, so the passing levels form a contiguous prefix.
    passing_levels = F.filter(sequence(lit(1), lit(LEVELS)), passes_risk_test)
    risk_bound = binomial.upper_bound(
        _count_rejected(_ANY_RULE, level, "good"), n_good, alpha_per_stratum
    )
    cutoffs = [
        _select_best_cutoff(rule_index, rule, level)
        for rule_index, rule in enumerate(rules)
    ]
    rule_names = lit([rule.name for rule in rules])
    return (
        strata.withColumn("n_good", _count_rejected(_ANY_RULE, lit(LEVELS + 1), "good"))
        .withColumn("level", size(passing_levels))
        .withColumn("risk_bound", when(level > 0, risk_bound))
        .withColumn("cutoffs", map_from_arrays(rule_names, array(*cutoffs)))
        .drop("tallies")
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Apply calibrated cutoffs to signals, adding ``failed_rules``, ``kept`` and ``risk_bound``."""
    failed = [
        when(rule.rejects(col("cutoffs")[rule.name]), rule.name) for rule in rules
    ]
    cutoffs = cutoffs.select("stratum", "cutoffs", "risk_bound")
    return (
        join_lookup(signals, cutoffs, "stratum", "doc_id")
        .withColumn("failed_rules", array_compact(array(*failed)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word n-grams with their start offsets, sorted so that duplicates are adjacent."""
    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    starts = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("start")
    return sort_array(arrays_zip(*build_window_slices(words, REPEAT_WINDOW), starts))


def _count_words_in_repeats(windows: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        is_equal = lit(True)
        for offset in reversed(range(REPEAT_WINDOW)):
            is_equal &= left[f"word_{offset}"] == right[f"word_{offset}"]
        positions = [
            window["start"] + offset
            for window in (left, right)
            for offset in range(REPEAT_WINDOW)
        ]
        return when(is_equal, array(*positions))

    repeated_positions = zip_with(
        windows, F.slice(windows, 2, size(windows)), get_repeated_positions
    )
    return size(array_distinct(flatten(array_compact(repeated_positions))))


def _count_rejections_by_level(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the good and bad documents first rejected at each level, per stratum and rule.

    A bad document is attributed only to the rules that reject it at the lowest level, so that no
    rule is enabled for documents that another rule already rejects.
    """
    first_level = col("first")
    is_attributed = ~col("good") & (col("col") == first_level)
    return (
        holdout.withColumn("levels", array(*(rule.first_level() for rule in rules)))
        .withColumn("first", array_min("levels"))
        .select(
            "stratum",
            "good",
            first_level,
            posexplode(array_prepend("levels", first_level)),
        )
        .groupBy(
            "stratum", (col("pos") + _ANY_RULE).alias("rule"), col("col").alias("level")
        )
        .agg(count_if("good").alias("good"), count_if(is_attributed).alias("bad"))
        .groupBy("stratum")
        .agg(collect_list(struct("rule", "level", "good", "bad")).alias("tallies"))
    )


def _count_rejected(rule_index: int, level: Column, label: str) -> Column:
    """Count the stratum's ``good`` or ``bad`` documents that a rule rejects at the given level."""
    counts = F.filter(
        "tallies",
        lambda entry: (entry["rule"] == rule_index) & (entry["level"] <= level),
    )
    return aggregate(counts, lit(0).cast("long"), lambda acc, entry: acc + entry[label])


def _select_best_cutoff(rule_index: int, rule: Rule, max_level: Column) -> Column:
    """Pick the cutoff up to ``max_level`` maximizing bad minus good rejections; null if no gain."""

    def score_level(level: Column) -> Column:
        gain = _count_rejected(rule_index, level, "bad") - _count_rejected(
            rule_index, level, "good"
        )
        return struct(gain.alias("gain"), level.alias("level"))

    best = array_max(transform(sequence(lit(0), max_level), score_level))
    return when(best["gain"] > 0, get(rule.ladder(), best["level"] - 1))
