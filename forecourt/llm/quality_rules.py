"""Heuristic quality rules evaluated as a short-circuit cascade, using only built-in Spark functions.

Each rule's cost and rejection rate are measured on a sample. Rules then run in descending order of rejections per
nanosecond, and evaluation stops at the first rule that rejects a document. The order affects the cost and which rule
is reported, but never whether a document is kept.

Words are split on ASCII whitespace and compared exactly.
"""

from collections.abc import Callable, Sequence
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
    least,
    lit,
    posexplode,
    reflect,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

SAMPLE_ROWS = 1000
WINDOW_WORDS = 8

_WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` references it, even inside a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_characters(text: Column, kind: str) -> Column:
    return F.length(regexp_replace(text, f"[^{kind}]+", ""))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate sliding windows.

    Sorting makes identical windows adjacent. To avoid counting overlaps twice, each duplicate window contributes the
    number of words up to the start of the next one, capped at `WINDOW_WORDS`.
    """

    def count_repeated_words(windows: Column) -> Column:
        sorted_windows = sort_array(
            transform(
                windows, lambda window, i: struct(window.alias("window"), i.alias("at"))
            )
        )
        return _let(_let(sorted_windows, find_duplicate_starts), count_covered_words)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    windows = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda start: concat_ws(
            " ", *(get(words, start + offset) for offset in range(WINDOW_WORDS))
        ),
    )
    repeated_count = _let(
        windows,
        lambda bound: when(_count_duplicates(bound) > 0, count_repeated_words(bound)),
    )
    return coalesce(when(size(words) > WINDOW_WORDS, repeated_count), lit(0))


# Metrics available to the rules, each computed from a text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: F.length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_characters(text, "#*$%&|<>"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_lines": lambda text, words: size(_lines(text)),
    "n_dup_lines": lambda text, words: _let(_lines(text), _count_duplicates),
    "n_letter_words": lambda text, words: regexp_count(
        text, lit(r"\p{L}[^\x20\x09-\x0D]*")
    ),
    "n_stutters": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
    "n_repeat_words": lambda text, words: _words_in_repeated_windows(words),
}


class Rule(NamedTuple):
    """A quality rule. `rejects` takes the metrics named in `measures`, in order, and is true if the document fails."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 20),
    Rule(
        "repeated_passages",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: 100 * repeated > 30 * words,
    ),
)

RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 3 * words) | (chars > 12 * words),
    ),
    Rule(
        "symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words
    ),
    Rule(
        "capitals",
        ("n_capitals", "word_chars"),
        lambda capitals, chars: 5 * capitals > 2 * chars,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda repeated, lines: 2 * repeated > lines,
    ),
    Rule(
        "few_letters",
        ("n_letter_words", "n_words"),
        lambda alpha_words, words: 5 * alpha_words < 3 * words,
    ),
    Rule(
        "stutter",
        ("n_stutters", "n_words"),
        lambda adjacent_repeats, words: 10 * adjacent_repeats > 3 * words,
    ),
)


class RuleEstimate(NamedTuple):
    """A rule's mean cost per sampled document and the fraction of the sample it rejects."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


def estimate(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile every rule on about `sample_rows` documents, timing each with the executor's clock in a single query.

    The `reported` metrics are computed for every document anyway, so they are excluded from each rule's cost.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    clock = reflect(lit("java.lang.System"), lit("nanoTime"))

    def time_rules(apply_rule: Callable[[Rule], Column], _: Column) -> Column:
        start_time = clock.alias("began")
        end_time = clock.alias("ended")
        return array(
            *(
                struct(start_time, apply_rule(rule).alias("rejects"), end_time)
                for rule in rules
            )
        )

    results = sample.select(_with_metrics(reported, time_rules).alias("trials")).select(
        posexplode("trials")
    )
    elapsed_ns = col("col.ended").cast("long") - col("col.began").cast("long")
    means = results.groupBy("pos").agg(
        avg(elapsed_ns), avg(col("col.rejects").cast("int"))
    )
    stats_by_rule = {rule_idx: stats for rule_idx, *stats in means.collect()}
    return [
        RuleEstimate(rule, *stats_by_rule.get(rule_idx, (0.0, 0.0)))
        for rule_idx, rule in enumerate(rules)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejections per unit cost, breaking ties by cost. Optimal for independent rules."""
    ranked = sorted(
        estimates,
        key=lambda est: (
            -est.rejection_rate / max(est.nanoseconds, 1),
            est.nanoseconds,
        ),
    )
    return [est.rule for est in ranked]


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reported: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `doc_id`, its `reported` metrics, the rule it was `rejected_by` (if any) and a `kept` flag.

    Null texts are treated as empty: all their metrics are 0 and they are too short. Texts are not truncated. Duplicate
    rows and null ids each get their own result, other columns are ignored, and empty input produces empty output.
    """
    result = _build_result_column(
        order_rules(estimate(docs, rules, reported)), reported
    )
    return docs.select("doc_id", result.alias("result")).select(
        "doc_id",
        *(f"result.measures.{name}" for name in reported),
        "result.rejected_by",
        col("result.rejected_by").isNull().alias("kept"),
    )


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that `evaluate_rules` marks as kept, with all their columns."""
    return docs.filter(
        _build_result_column(order_rules(estimate(docs, rules)), ())[
            "rejected_by"
        ].isNull()
    )


def _build_result_column(
    ordered_rules: Sequence[Rule], reported: Sequence[str]
) -> Column:
    def find_first_rejection(
        apply_rule: Callable[[Rule], Column], metrics: Column
    ) -> Column:
        rejected_by = coalesce(
            *(when(apply_rule(rule), rule.name) for rule in ordered_rules)
        )
        return struct(metrics.alias("measures"), rejected_by.alias("rejected_by"))

    return _with_metrics(reported, find_first_rejection)


def _with_metrics(
    reported: Sequence[str], body: Callable[[Callable[[Rule], Column], Column], Column]
) -> Column:
    """Split the text and compute the `reported` metrics once, then call `body` with a rule evaluator and those metrics.

    Other metrics are computed lazily, only when a rule that needs them is evaluated.
    """
    text = coalesce("text", lit(""))

    def with_words(words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return METRICS[name](text, words).cast("long")

        def with_reported(metrics: Column) -> Column:
            def apply_rule(rule: Rule) -> Column:
                values = array(
                    *(
                        metrics[name] if name in reported else compute_metric(name)
                        for name in rule.measures
                    )
                )
                return _let(
                    values,
                    lambda bound: rule.rejects(
                        *(bound[i] for i in range(len(rule.measures)))
                    ),
                )

            return body(apply_rule, metrics)

        return _let(
            struct(*(compute_metric(name).alias(name) for name in reported)),
            with_reported,
        )

    return _let(regexp_extract_all(text, lit(_WORD), 0), with_words)
