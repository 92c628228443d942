"""Quality rules, run as a cascade that stops at a document's first failure. All in built-in expressions.

For independent rules the cheapest order is by rejections per unit of cost. Both are measured on a sample. The
order only saves work: every document meets every rule until one rejects it, so no verdict depends on the sample.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    java_method,
    least,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardflow.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    null_to_empty,
    map_sliding_windows,
    extract_words,
)

REPEAT_WINDOW = 5


class RuleProfile(NamedTuple):
    """What a rule did on the sample."""

    name: str
    rejected_share: float
    nanoseconds_per_row: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / self.nanoseconds_per_row


def compute_text_signals(
    text: Column | str = "text", split: Column | None = None
) -> dict[str, Column]:
    """Counts over a whole text, all 0 for null. ``split`` names its words where a column already holds them.

    ``word_chars`` are the code points in words, ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier line, and ``n_repeat_words`` the words in five-word windows that the
    text holds more than once.
    """
    split = extract_words(text) if split is None else split
    lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    signals = {
        "n_words": size(split),
        "word_chars": length(concat_ws("", split)),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": let(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": let(
            split,
            lambda found: let(
                map_sliding_windows(found, REPEAT_WINDOW, xxhash64),
                _count_repeated_words,
            ),
        ),
    }
    return {name: signal.cast("long") for name, signal in signals.items()}


def build_base_rules(signals: Mapping[str, Column]) -> dict[str, Column]:
    """The two rules that hold for any kind of text. A rule is true where it rejects."""
    return {
        "too_short": signals["n_words"] < 10,
        "repetitive": 100 * signals["n_repeat_words"] > 20 * signals["n_words"],
    }


def build_prose_rules(
    text: Column | str = "text", signals: Mapping[str, Column] | None = None
) -> dict[str, Column]:
    """The base rules, and those that tell prose from markup, listings and noise."""
    signals = signals or compute_text_signals(text)
    n_words = signals["n_words"]
    word_chars = signals["word_chars"]
    lines = F.split(null_to_empty(text), "\n")

    def line_share(count: Column) -> Column:
        """Fewer than three lines make no pattern."""
        return let(
            count, lambda found: when(found >= 3, found / size(lines)).otherwise(0.0)
        )

    cut_off = F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
    return build_base_rules(signals) | {
        "odd_word_length": let(
            try_divide(word_chars, n_words), lambda mean: ~mean.between(2, 15)
        ),
        "symbol_heavy": 4 * signals["n_symbols"] > n_words,
        "repeated_lines": line_share(signals["n_dup_lines"]) > 0.3,
        "cut_off_lines": line_share(size(cut_off)) > 0.3,
        "mostly_digits": 2 * count_matches(text, "[0-9]") > word_chars,
        "mostly_capitals": 2 * count_matches(text, r"\p{Lu}") > word_chars,
    }


def sample_documents(
    documents: DataFrame, rows: int = 2000, seed: int = 0
) -> DataFrame:
    """About so many rows, from all over the table."""
    return documents.sample(
        fraction=min(1.0, rows / max(documents.count(), 1)), seed=seed
    )


def profile_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[RuleProfile]:
    """Time every rule on every row of a sample; most rejections per cost first, then the cheapest.

    The executors read their clock between one rule and the next, so one job measures them all.
    """

    def clock() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trial(rule: Column) -> Column:
        rejected = when(rule, 1).otherwise(0).alias("rejected")
        return let(
            clock(), lambda began: struct(rejected, (clock() - began).alias("cost"))
        )

    trials = sample.select(
        posexplode(array(*map(trial, rules.values()))).alias("rule", "trial")
    )
    means = trials.groupBy("rule").agg(avg("trial.rejected"), avg("trial.cost"))
    measured = {
        rule: (rejected, max(cost, 1.0)) for rule, rejected, cost in means.collect()
    }
    profiles = [
        RuleProfile(name, *measured.get(number, (0.0, 1.0)))
        for number, name in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda rule: (-rule.rejections_per_cost, rule.nanoseconds_per_row)
    )


def apply_rules(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``kept``, and as ``rejected_by`` the first rule of the cascade that a document fails.

    ``kept`` is the same on every run. For a document that fails several rules, ``rejected_by`` follows the
    measured order. A rule that gives null rejects nothing. The default ``prose_rules`` read whole texts and reject
    null and empty ones as too short. Each row is judged on its own, whatever its id. Input columns with the added
    names are replaced, and no rows give no rows.

    Where the rules read computed columns, pass a ``sample`` that was drawn before they were computed.
    """
    rules = build_prose_rules() if rules is None else rules
    if not rules:
        raise ValueError("A cascade needs at least one rule")
    order = [
        profile.name
        for profile in profile_rules(
            sample_documents(documents) if sample is None else sample, rules
        )
    ]
    first_failure = coalesce(*(when(rules[name], name) for name in order))
    return documents.withColumn("rejected_by", first_failure).withColumn(
        "kept", col("rejected_by").isNull()
    )


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice. Sorting keeps long texts from costing their square."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["hash"] for step in (-1, 1))
            return (before == window["hash"]) | (after == window["hash"])

        return sort_array(F.filter(ordered, has_twin)["start"])

    def words_covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    placed = transform(
        windows, lambda window, at: struct(window.alias("hash"), at.alias("start"))
    )
    covered = let(let(sort_array(placed), starts_of_repeats), words_covered)
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(covered)
