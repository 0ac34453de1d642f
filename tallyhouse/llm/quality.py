"""Heuristic quality rules in the manner of Rae et al. (2021), as a table of thresholds.

The table is compiled into one expression over the text. There is no shuffle and no user function,
and the work for a text of n words is of the order n log n.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.expressions import let
from tallyhouse.llm.tables import nest_rows, unnest_rows
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.frames import named

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_PATTERN = r"^\s*[-*•‣◦▪]"
ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_NGRAM_SIZE = 3

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with you
    als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au avec ce dans de du en est et il la le les par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Bounds, inclusive, on one of the counts or on its ratio to another."""

    name: str
    count: str
    per: str | None = None
    lowest: float | None = None
    highest: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """A ratio whose divisor is 0 breaks no rule."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return coalesce((value < self.lowest) | (value > self.highest), lit(False))


RULES = (
    QualityRule("too_short", "n_words", lowest=50),
    QualityRule("odd_word_length", "word_chars", "n_words", lowest=3, highest=10),
    QualityRule("many_symbols", "n_symbols", "n_words", highest=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", lowest=0.02),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", highest=0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", highest=0.5),
    QualityRule("mostly_bullets", "n_bullet_lines", "n_lines", highest=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", highest=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts of each whole text, the names of its ``broken_rules``, and ``kept`` if none.

    * ``n_words``, and ``word_chars``, the code points in them;
    * ``n_symbols`` and ``n_stop_words``, the latter in lower case or capitalised;
    * ``n_lines`` with a word, and of those ``n_dup_lines`` that equal an earlier one,
      ``n_bullet_lines`` and ``n_ellipsis_lines``;
    * ``n_repeat_words``, which lie in a window of three words that the text has more than once.

    A null text counts as an empty one. Each row is judged by itself, so null and repeated ids make
    no difference. Input columns named like a result are replaced.
    """
    assessed = _apply_rules(docs, rules, stop_words)
    return unnest_rows(assessed, *assessed.drop("row").columns)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows, unchanged, that ``assess_quality`` keeps."""
    return unnest_rows(_apply_rules(docs, rules, stop_words).filter("kept"))


def _apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> DataFrame:
    text = coalesce("row.text", lit(""))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        all_words,
        lambda w: let(all_lines, lambda n: _text_counts(text, w, n, stop_words)),
    )
    # As a generator's output, the counts are not computed again by each filter on them.
    counted = nest_rows(docs).select(
        "row", explode_outer(array(counts)).alias("counts")
    )

    names = [when(rule.is_broken(col("counts")), rule.name) for rule in rules]
    broken = array_compact(array(*names).cast("array<string>"))
    verdict = {"broken_rules": broken, "kept": size(broken) == 0}
    return counted.select("row", "counts.*", *named(verdict))


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words)})
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_PATTERN))
        ),
        "n_repeat_words": when(
            size(words) > REPEAT_NGRAM_SIZE, _count_repeated_words(words)
        ).otherwise(0),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Sorting hashes, which is cheap, finds suspect windows; sorting their words confirms them."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def hashed(start: Column) -> Column:
        return shiftleft(F.hash(*window(start)).cast("long"), 32) + start

    def spelled(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)
    suspects = _filter_duplicate_keys(
        transform(starts, hashed), lambda both: shiftright(both, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(suspects, spelled), lambda both: both["phrase"]
    )
    covered = transform(
        repeated["start"], lambda at: sequence(at, at + REPEAT_NGRAM_SIZE - 1)
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Sorting items must bring equal keys together."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return let(sort_array(items), beside_an_equal)
