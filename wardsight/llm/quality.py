"""Quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.llm.frames import WORD_CHARACTER, bind_once, select_texts, split_words

REPEAT_WINDOW = 5

# Function words of English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on or that the this to was with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les pas pour que qui sur un une".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)

# Each measure that a rule can name, as a count and the count that divides it, if any.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """One of the `MEASURES` must lie in [least, most], in texts of at least ``from_words`` words."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"Rule {self.name} names {self.measure}; the measures are {', '.join(QUALITY_METRICS)}."
            )

    def broken_by(self, counts: Column) -> Column:
        """Whether a text with these counts breaks the rule. A share of nothing breaks none."""
        count, whole = QUALITY_METRICS[self.measure]
        value = F.try_divide(counts[count], counts[whole]) if whole else counts[count]
        outside = (value < F.lit(self.least)) | (value > F.lit(self.most))
        return F.coalesce(
            outside & (counts["n_words"] >= self.from_words), F.lit(False)
        )


BASE_RULES = (
    Rule("too_short", "words", least=10),
    Rule("repeated_words", "repeated_word_share", most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_length", least=2, most=14),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("shouting", "capital_share", most=0.3),
    Rule("digits", "digit_share", most=0.3),
    Rule("few_stop_words", "stop_word_share", least=0.03, from_words=50),
    Rule("duplicate_lines", "duplicate_line_share", most=0.5),
    Rule("bullet_lines", "bullet_line_share", most=0.9),
    Rule("ellipsis_lines", "ellipsis_line_share", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts behind the `MEASURES`, the names of the ``failed_rules``, and ``kept``.

    Rows are judged alone, so repeated rows and null ids get a result each, and an empty table gives an empty
    one. A null text counts as empty: all its counts are 0. A value exactly on a threshold passes.
    """

    def verdict(counts: Column) -> Column:
        return F.struct(
            counts.alias("counts"), _failed_rules(counts, rules).alias("failed_rules")
        )

    judged = select_texts(docs).select(
        "doc_id",
        bind_once(_compute_text_counts(F.col("text"), stop_words), verdict).alias(
            "verdict"
        ),
    )
    failed = F.col("verdict.failed_rules")
    return judged.select(
        "doc_id", "verdict.counts.*", failed, (F.size(failed) == 0).alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `assess` keeps, with all their columns."""
    counts = _compute_text_counts(docs["text"], stop_words)
    return docs.filter(
        bind_once(counts, lambda bound: F.size(_failed_rules(bound, rules)) == 0)
    )


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    names = F.array(*(F.when(rule.broken_by(counts), rule.name) for rule in rules))
    return F.filter(names.cast("array<string>"), lambda name: name.isNotNull())


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    text = F.coalesce(text, F.lit(""))
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def count(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        residue = parts["residue"]

        def characters(pattern: str) -> Column:
            return F.length(residue) - F.length(F.regexp_replace(residue, pattern, ""))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": characters("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": characters(r"\p{Lu}"),
            "n_digits": characters("[0-9]"),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• "),
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    # Special characters are counted in the little that is left without small letters and spaces.
    residue = F.regexp_replace(text, "[a-z ]+", "")
    return bind_once(
        F.struct(
            split_words(text).alias("words"),
            lines.alias("lines"),
            residue.alias("residue"),
        ),
        count,
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return (
        line.endswith("...")
        | line.endswith("…")
        | line.endswith("...\r")
        | line.endswith("…\r")
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting brings equal windows together: first by a hash above their start, in one number, and then the few that
    tie by the words themselves.
    """
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def tied(items: Column, key: Callable[[Column], Column]) -> Column:
        """The items that share their key with another; those in the middle of a run come twice."""

        def pairs(ordered: Column) -> Column:
            ties = F.filter(
                F.sequence(F.lit(1), F.size(ordered) - 1),
                lambda i: key(ordered[i]) == key(ordered[i - 1]),
            )
            return F.flatten(
                F.transform(ties, lambda i: F.array(ordered[i - 1], ordered[i]))
            )

        return bind_once(
            F.sort_array(items),
            lambda ordered: F.when(F.size(ordered) > 1, pairs(ordered)),
        )

    def hashed(hashes: Column) -> Column:
        shifted = F.arrays_zip(
            *(F.slice(hashes, step + 1, n_windows) for step in range(REPEAT_WINDOW))
        )
        return F.transform(
            shifted,
            lambda five, start: F.shiftleft(F.xxhash64(five), 31).bitwiseOR(start),
        )

    def covered(at: Column) -> Column:
        fresh = F.transform(
            at, lambda start, i: F.least(F.get(at, i + 1) - start, F.lit(REPEAT_WINDOW))
        )
        return F.aggregate(fresh, F.lit(0), lambda total, more: total + more)

    suspects = tied(
        bind_once(F.transform(words, lambda word: F.xxhash64(word)), hashed),
        lambda x: F.shiftright(x, 31),
    )
    starts = F.array_distinct(
        F.transform(suspects, lambda x: x.bitwiseAND(2**31 - 1).cast("int"))
    )
    spelled = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("at")
        ),
    )
    repeated = F.sort_array(tied(spelled, lambda item: item["words"])["at"])
    return F.coalesce(F.when(n_windows > 1, bind_once(repeated, covered)), F.lit(0))
