"""Quality filtering by weak supervision, using only Spark SQL functions.

Each rule votes for or against a document, or abstains. No labels are needed: rule accuracies are
estimated from agreement between rules by expectation-maximisation (after Dawid and Skene, 1979).
A document is kept if its posterior probability of being good meets a threshold, so a single
incorrect rule can be outvoted where all-must-pass filtering would drop the document.

Texts are read once and never shuffled. Fitting needs only the document count for each vote pattern,
and there are at most ``3 ** n_rules`` patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    exp,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

from homeworth.llm import corpus

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
MAX_RULES = 12

# The prior on each rule's accuracy is equivalent to 7 correct votes out of 10.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
_TOLERANCE = 1e-6

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# The most common function words in English, French, German and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that "
    "de la le les et un des du "
    "der die das und den zu von mit "
    "el que y los las por en con"
).split()
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class LabellingRule(NamedTuple):
    """SQL predicates on the output of ``compute_text_signals``. The rule abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad_if), -1).when(expr(self.good_if), 1).otherwise(0)


RULES = (
    LabellingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabellingRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    LabellingRule(
        "plain_words", "n_odd_words > 0.3 * n_words", "n_odd_words < 0.1 * n_words"
    ),
    LabellingRule("function_words", "n_function_words < 2", "n_function_words >= 5"),
    LabellingRule("capitals", "n_capitals > 0.5 * n_letters"),
    LabellingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    LabellingRule(
        "word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"
    ),
    LabellingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabellingRule("repeated_phrases", "n_repeat_words > 0.4 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated class prior (fraction of good documents) and accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Run expectation-maximisation until the estimates converge."""
        patterns = sorted(pattern_counts.items())
        model = cls(0.5, (_PRIOR_ACCURACY,) * n_rules)
        while True:
            previous, model = model, model._improved(patterns)
            if math.dist(previous._estimates(), model._estimates()) < _TOLERANCE:
                return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        weighted_votes = (
            votes[rule_index] * _logit(accuracy)
            for rule_index, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(_logit(self.good_share)))))

    def _estimates(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracies

    def _improved(self, patterns: Sequence[tuple[tuple[int, ...], int]]) -> LabelModel:
        bias, *weights = map(_logit, self._estimates())
        n_good, n_docs = 1.0, 2.0
        n_correct = [_PRIOR_ACCURACY * _PRIOR_VOTES] * len(weights)
        n_votes = [_PRIOR_VOTES] * len(weights)
        for votes, count in patterns:
            p_good = 1 / (1 + math.exp(-bias - math.sumprod(votes, weights)))
            n_good = n_good + p_good * count
            n_docs = n_docs + count
            for rule_index, vote in enumerate(votes):
                if vote:
                    n_correct[rule_index] += count * (
                        p_good if vote > 0 else 1 - p_good
                    )
                    n_votes[rule_index] += count
        # Floor accuracy at 0.5 so that a poor rule gets zero weight instead of inverted votes.
        accuracies = tuple(
            max(correct / total, 0.5) for correct, total in zip(n_correct, n_votes)
        )
        return LabelModel(n_good / n_docs, accuracies)


@dataclass(frozen=True)
class QualityAssessment:
    """Documents with their materialised signals, rule ``votes`` and the label model fitted to them."""

    docs: DataFrame
    voted: DataFrame
    model: LabelModel

    @classmethod
    def of(
        cls, docs: DataFrame, rules: Sequence[LabellingRule] = RULES
    ) -> QualityAssessment:
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"Give 1 to {MAX_RULES} rules")
        votes = array(*[rule.vote() for rule in rules])
        signals_with_votes = corpus.materialise(compute_text_signals(docs)).withColumn(
            "votes", votes
        )
        pattern_rows = signals_with_votes.groupBy("votes").count().collect()
        pattern_counts = {tuple(pattern): n_docs for pattern, n_docs in pattern_rows}
        return cls(docs, signals_with_votes, LabelModel.fit(pattern_counts, len(rules)))

    def report(self, min_probability: float = MIN_PROBABILITY) -> DataFrame:
        """Return the counts, ``base_failed``, ``kept``, probability and votes for each input row.

        Regardless of the votes, a document fails if it has fewer than 50 words or if more than half
        of them are in repeated phrases. Null and empty texts therefore fail. IDs do not affect the
        result: null and duplicate IDs pass through, and duplicate rows get the same result.
        """
        columns = ["base_failed", "kept", "quality_probability", "votes"]
        return self._verdicts(min_probability).select(
            "row_key.doc_id", *_COUNT_COLUMNS, *columns
        )

    def kept_documents(self, min_probability: float = MIN_PROBABILITY) -> DataFrame:
        """Return the input rows that ``report`` marks as ``kept``, with all their columns."""
        rejected = (
            self._verdicts(min_probability).where("NOT kept").select("row_key", "kept")
        )
        return (
            corpus.join_by_row_key(self.docs, rejected.distinct())
            .where("kept IS NULL")
            .select("doc.*")
        )

    def _verdicts(self, min_probability: float) -> DataFrame:
        too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        fails_base_checks = (col("n_words") < MIN_WORDS) | too_repetitive
        probability = self.model.probability(col("votes"))
        passes_filter = ~fails_base_checks & (probability >= min_probability)
        return self.voted.withColumns(
            {
                "base_failed": fails_base_checks,
                "kept": passes_filter,
                "quality_probability": probability,
            }
        )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key`` and the count features available to labelling rules.

    Words are delimited by space and U+0009 to U+000D, and lines by line feeds; blank lines are
    ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in any trigram that occurs more than once. ``n_odd_words`` counts words that end in
    neither a letter nor a digit, allowing for one trailing punctuation mark. ``n_function_words``
    counts distinct function words.
    """
    text = col("text")
    # Compute each array in its own projection; inside a lambda it would be recomputed per element.
    tokenized = (
        docs.select(corpus.row_key(), corpus.text())
        .withColumn(
            "words", regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
        )
        .withColumn(
            "lines",
            F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            ),
        )
        .withColumn(
            "marks",
            regexp_replace(
                text, rf"[a-z{_WHITESPACE_CHARS}\p{{Ll}}\p{{Lo}}\p{{M}}]+", ""
            ),
        )
        .withColumn("word_chars", length(array_join("words", "")))
        .withColumn("phrases", _sorted_trigrams())
        .withColumn("repeats", _repeated_trigram_starts())
    )
    repeated_positions_sql = "concat(repeats, transform(repeats, at -> at + 1), transform(repeats, at -> at + 2))"
    non_alnum_pattern = rf"[^a-z{_WHITESPACE_CHARS}\p{{L}}\p{{M}}\p{{N}}]"
    non_alnum_ending_pattern = rf"{non_alnum_pattern}(?![^{_WHITESPACE_CHARS}])(?<![\p{{L}}\p{{M}}\p{{N}}][.,;:!?)\"'])"
    signals = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": _count_char_class("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(expr(repeated_positions_sql))),
        "n_lines": size("lines"),
        "n_letters": col("word_chars") - _count_char_class(r"\P{L}"),
        "n_capitals": _count_char_class(r"\p{Lu}"),
        "n_exclamations": _count_char_class("!"),
        "n_odd_words": regexp_count(text, lit(non_alnum_ending_pattern)),
        "n_function_words": size(array_intersect("words", lit(_FUNCTION_WORDS))),
    }
    signal_columns = [
        signal.cast("bigint").alias(name) for name, signal in signals.items()
    ]
    return corpus.add_optimizer_barrier(tokenized.select("row_key", *signal_columns))


def _count_char_class(char_class: str) -> Column:
    """Count ``char_class`` matches in ``marks``, the text without whitespace or lowercase letters."""
    return length(regexp_replace("marks", f"[^{char_class}]+", ""))


def _sorted_trigrams() -> Column:
    """Return the trigrams of ``words`` with their positions, sorted so that duplicates are adjacent."""
    trigram_sql = "concat(words[at], ' ', words[at + 1], ' ', words[at + 2])"
    trigram_array_sql = f"transform(sequence(0, size(words) - 3), at -> struct({trigram_sql} AS phrase, at AS at))"
    return expr(f"if(size(words) < 3, array(), sort_array({trigram_array_sql}))")


def _repeated_trigram_starts() -> Column:
    is_duplicate_sql = "own.phrase = get(phrases, i - 1).phrase OR own.phrase = get(phrases, i + 1).phrase"
    return expr(f"filter(phrases, (own, i) -> {is_duplicate_sql}).at")


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
