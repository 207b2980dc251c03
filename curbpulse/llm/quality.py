"""Clean documents line by line, then reject those that lose too much of their text.

The line rules follow C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). All logic uses
built-in row-level expressions: there are no shuffles or Python UDFs, and no step is quadratic in
the text length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.texts import sanitized_text, with_struct_fields

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_DOUBLED_MARK = r"[!?][!?]"
# Menu or breadcrumb separator: a pipe anywhere, or another separator character after a space.
_NAV_SEPARATOR = r"[|>»›·•](?<=\|| .)"
# Captures every overlapping word trigram in text delimited by single spaces.
_WORD_TRIGRAM = r"\G(?=([^ ]++ [^ ]++ [^ ]++))[^ ]++ "
# Sentence-ending punctuation in Latin, East Asian, Arabic and Indic scripts.
_TERMINAL_PUNCTUATION = ".!?…。！？؟۔।"
# Common web page boilerplate, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of use",
    "use of cookies",
    "uses cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # Navigation: at least two separators, and at most this many words per entry on average.
    max_menu_entry_words: int = 3
    # Boilerplate: a line that contains one of the phrases and has at most this many words.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 30
    # Also boilerplate: a duplicate of an earlier line, with at least this many words.
    min_repeated_line_words: int = 5
    # Punctuation: no terminal punctuation, or symbols and doubled marks per word exceed this ratio.
    max_marks_per_word: float = 0.5
    # Document level: minimum word count, and maximum percentages of repeated words and removed text.
    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text`` (the text without failed lines), a ``kept`` flag and quality metrics.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an
      earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once) describe
      the input text. ``base_failed`` is true if that text is too short or too repetitive.
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count removed
      lines by their first failed rule. ``lost_chars`` is their total length. Blank lines are kept.
    - ``kept`` is false if ``base_failed`` is true or too much of the text is removed.

    Null text is treated as empty and rejected. Rows are evaluated independently, including
    duplicates. Other columns pass through unless an output column has the same name.
    """
    return with_struct_fields(
        docs, _let(sanitized_text(), lambda text: _evaluate_document(text, rules))
    )


def filter_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``clean_documents``, with the input columns and cleaned ``text``."""
    kept_df = clean_documents(
        docs.select(F.struct("*").alias("row"), "text"), rules
    ).filter("kept")
    return kept_df.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _evaluate_document(text: Column, rules: QualityRules) -> Column:
    def build_result(lines: Column, words: Column) -> Column:
        base_failed = (words["count"] < rules.min_words) | (
            100 * words["repeated"] > rules.max_repeated_percent * words["count"]
        )
        passed = F.filter(lines, lambda line: line["fault"].isNull())
        failed = F.filter(lines, lambda line: line["fault"].isNotNull())
        lost_chars = _length(F.array_join(failed["text"], ""))
        return F.struct(
            words["count"].alias("n_words"),
            words["chars"].alias("word_chars"),
            F.aggregate(lines["n_symbols"], F.lit(0).cast("bigint"), add).alias(
                "n_symbols"
            ),
            _count_occurrences(lines["is_repeat"], True).alias("n_dup_lines"),
            words["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (100 * lost_chars <= rules.max_lost_percent * _length(text))
            ).alias("kept"),
            *(
                _count_occurrences(lines["fault"], rule).alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
            lost_chars.alias("lost_chars"),
            F.array_join(passed["text"], "\n").alias("clean_text"),
        )

    def summarize_lines(lines: Column) -> Column:
        word_stats = _let(F.flatten(lines["words"]), _compute_word_stats)
        return _let(word_stats, lambda stats: build_result(lines, stats))

    return _let(_evaluate_lines(text, rules), summarize_lines)


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    """Return each line with its metrics and ``fault``. Sorting by text makes duplicates adjacent."""

    def add_line_stats(sorted_lines: Column) -> Column:
        def compute_line_stats(line: Column, index: Column) -> Column:
            line_text = line["text"]
            prev_text = F.get(sorted_lines, index - 1)["text"]
            return F.struct(
                line["number"].alias("number"),
                line_text.alias("text"),
                _split_words(line_text).alias("words"),
                F.regexp_count(line_text, F.lit(_SYMBOL)).alias("n_symbols"),
                (
                    line_text.eqNullSafe(prev_text)
                    & (F.size(_split_words(line_text)) > 0)
                ).alias("is_repeat"),
            )

        return F.sort_array(F.transform(sorted_lines, compute_line_stats))

    numbered_lines = F.transform(
        F.split(text, "\n"),
        lambda line, index: F.struct(line.alias("text"), index.alias("number")),
    )
    lines = _let(F.sort_array(numbered_lines), add_line_stats)
    return F.transform(
        lines, lambda line: line.withField("fault", _first_failed_rule(line, rules))
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    text = line["text"]
    n_words = F.size(line["words"])
    n_entry_words = F.size(_split_words(F.regexp_replace(text, _NAV_SEPARATOR, " ")))
    is_navigation = _let(
        F.regexp_count(text, F.lit(_NAV_SEPARATOR)),
        lambda n_seps: (n_seps >= 2)
        & (n_entry_words <= rules.max_menu_entry_words * (n_seps + 1)),
    )
    is_boilerplate = (n_words <= rules.max_notice_words) & _let(
        F.lower(text),
        lambda lower_text: _contains_any(lower_text, rules.boilerplate_phrases),
    )
    is_duplicate = line["is_repeat"] & (n_words >= rules.min_repeated_line_words)
    n_marks = line["n_symbols"] + F.regexp_count(text, F.lit(_DOUBLED_MARK))
    is_noisy = n_marks > rules.max_marks_per_word * n_words
    return (
        F.when(n_words == 0, F.lit(None))
        .when(is_navigation, "navigation")
        .when(is_boilerplate | is_duplicate, "boilerplate")
        .when(is_noisy | ~_contains_any(text, _TERMINAL_PUNCTUATION), "punctuation")
    )


def _compute_word_stats(words: Column) -> Column:
    def build_stats(joined_text: Column) -> Column:
        n_repeated = _let(
            F.regexp_extract_all(joined_text, F.lit(_WORD_TRIGRAM)),
            _count_repeated_words,
        )
        return F.struct(
            F.size(words).cast("bigint").alias("count"),
            (_length(joined_text) - F.greatest(F.size(words) - 1, F.lit(0))).alias(
                "chars"
            ),
            n_repeated.cast("bigint").alias("repeated"),
        )

    return _let(F.array_join(words, " "), build_stats)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Integers sort much faster than strings, so the first pass sorts keys that pack a hash into the
    high 32 bits and the start index into the low 32. Only hash matches are then compared as text.
    """

    def lookup_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(windows[start].alias("text"), start.alias("start"))

    keys = F.transform(
        windows, lambda text, start: F.shiftleft(F.xxhash64(text), 32) + start
    )
    candidates = _find_duplicates(keys, lambda key: F.shiftright(key, 32))
    repeated = _find_duplicates(
        F.transform(F.array_distinct(candidates), lookup_trigram), lambda w: w["text"]
    )
    positions = F.transform(
        repeated["start"], lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key, once or twice each. Items must sort in key order."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def pair_if_equal(item: Column, next_item: Column) -> Column:
            return F.when(key(item) == key(next_item), F.array(item, next_item))

        pairs = F.zip_with(
            sorted_items, F.slice(sorted_items, 2, F.size(sorted_items)), pair_if_equal
        )
        return F.flatten(F.array_compact(pairs))

    return _let(F.sort_array(items), find_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _length(text: Column) -> Column:
    return F.length(text).cast("bigint")


def _contains_any(text: Column, substrings: str | tuple[str, ...]) -> Column:
    return reduce(or_, map(text.contains, substrings), F.lit(False))


def _count_occurrences(items: Column, value: object) -> Column:
    return (F.size(items) - F.size(F.array_remove(items, value))).cast("bigint")
