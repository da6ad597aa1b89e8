"""Quality rules: a table of thresholds on text measures, compiled into one Spark projection.

All measures are built-in SQL expressions over the text, so judging a corpus is one scan without
a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on", "with", "as",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "pour", "dans", "par",
    "el", "los", "las", "y", "en", "del", "se", "con", "una", "su", "no", "es",
)


@dataclass(frozen=True)
class Rule:
    """A measure must lie in [low, high]; a missing bound does not bind."""

    measure: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        value = F.col(self.measure)
        bounds = [value < self.low] if self.low is not None else []
        bounds += [value > self.high] if self.high is not None else []
        return reduce(Column.__or__, bounds, F.lit(False))


#: Bounds outside of which a text is hardly prose.
RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.02),
    Rule("stutter_share", high=0.2),
    Rule("duplicate_line_share", high=0.5),
    Rule("ellipsis_line_share", high=0.3),
    Rule("bullet_line_share", high=0.9),
)


def word_array(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    inner = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def repeated_words(words: str, hashes: str) -> Column:
    """Number of words inside windows that occur twice or more in the text, first ones included.

    ``hashes`` holds the 64-bit hash of the window at each word. If all differ, nothing repeats.
    Otherwise they are sorted with their places; equal neighbours are repeats; and the places,
    in text order, cover WINDOW words each, less where the next one overlaps."""
    places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(sorted_places: Column) -> Column:
        n = F.size(sorted_places)

        def same(i: Column, j: Column) -> Column:
            return F.get(sorted_places, i)["h"] == F.get(sorted_places, j)["h"]

        def repeats(_: Column, i: Column) -> Column:
            return ((i > 0) & same(i, i - 1)) | ((i < n - 1) & same(i, i + 1))

        return F.array_sort(F.transform(F.filter(sorted_places, repeats), lambda p: p["i"]))

    def total(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)),
        )
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def bind(value: Column, use) -> Column:
        """``use(value)`` with ``value`` computed once: a lambda over an array of one element."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    return F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")
    ).otherwise(bind(bind(places, covered), total))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures that rules may name, and the counts behind them. Null text has
    no words and no lines; ratios of nothing are 0."""
    words, lines, hashes = "_words", "_lines", "_hashes"
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns(
        {
            words: word_array(body),
            lines: F.filter(F.split(body, "\n"), lambda x: F.length(F.trim(x, F.lit(WHITE_SPACE))) > 0),
            "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("bigint"),
        }
    )
    starts = F.when(
        F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    ).otherwise(F.array().cast("array<int>"))
    out = out.withColumn(
        hashes, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    )

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda x: x.rlike(pattern)))

    out = out.withColumns(
        {
            "n_words": F.size(words).cast("bigint"),
            "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
            "n_repeat_words": repeated_words(words, hashes),
            "_stop": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "_stutter": F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))),
            "_ellipsis": lines_like(r"(\.\.\.|…)\s*$"),
            "_bullet": lines_like(r"^\s*[-*•]"),
        }
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return out.withColumns(
        {
            "mean_word_chars": share("word_chars", "n_words"),
            "symbols_per_word": share("n_symbols", "n_words"),
            "stop_word_share": share("_stop", "n_words"),
            "stutter_share": share("_stutter", "n_words"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "ellipsis_line_share": share("_ellipsis", "n_lines"),
            "bullet_line_share": share("_bullet", "n_lines"),
        }
    ).drop(words, lines, hashes, "_stop", "_stutter", "_ellipsis", "_bullet")


def judge(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """``doc_id`` with its counts, ``base_failed`` (fewer than ``min_words`` words, or over
    ``max_repeat_percent`` percent of them in repeated windows), ``broken_rules`` (the measures
    out of bounds) and ``kept``: whether the text passed everything."""
    measured = measure(docs.select("doc_id", "text")).drop("text")
    broken = F.array_compact(F.array(*(F.when(r.broken(), F.lit(r.measure)) for r in rules)))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return measured.withColumns({"base_failed": failed, "broken_rules": broken}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )
