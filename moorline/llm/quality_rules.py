"""Weakly supervised quality filtering using only native Spark expressions.

Each rule labels a document as good or bad, or abstains. Expectation-maximisation (Dawid and Skene,
1979) uses the agreement between rules to estimate each rule's accuracy on good and bad documents.
Documents are then filtered by posterior probability, so one unreliable rule can't veto a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from moorline.llm.batches import text_or_empty
from moorline.llm.words import WORD
from moorline.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10


@dataclass(frozen=True)
class Rule:
    """A labelling rule: two SQL predicates on ``text`` and its stats. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a ``GOOD``, ``BAD`` or ``ABSTAIN`` column, abstaining on texts with no words."""
        return (
            when(col("n_words") == 0, ABSTAIN)
            .when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule("plain_words", "n_odd_words <= 0.1 * n_words", "n_odd_words > 0.3 * n_words"),
    Rule(
        "function_words",
        "n_short_words >= 0.15 * n_words",
        "n_short_words < 0.08 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines >= 0.8 * n_lines",
        "n_ended_lines < 0.3 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, statistics, ``votes``, ``base_failed``, ``p_good`` and ``kept`` per row.

    A text fails the base filter if it has fewer than 50 words or more than half of its words are in
    repeated trigrams. Other texts are kept if ``p_good`` is at least ``min_probability``. The label
    model is fitted on vote pattern counts over all rows (at most ``3 ** len(rules)`` patterns).

    Null text is treated as empty: all counts are 0 and it fails the base filter. Texts are never
    truncated. Every row is scored, including duplicates and rows with a null id, and identical
    texts get identical results. Other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    votes = array(*[rule.vote() for rule in rules])
    votes_df = materialize(
        text_statistics(docs).withColumn("votes", votes).drop("text")
    )
    counts = {
        tuple(pattern): n for pattern, n in votes_df.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(counts, len(rules))
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (
        votes_df.withColumn("base_failed", base_failed)
        .withColumn("p_good", model.probability(col("votes")))
        .withColumn("kept", ~col("base_failed") & (col("p_good") >= min_probability))
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the counts used by rules. Only lines with a word count."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = docs.select("doc_id", text_or_empty("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    tokenized_df = tokenized_df.withColumn("windows", _sorted_trigrams(words))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("windows")),
        "n_lines": size(lines),
        "n_ended_lines": size(F.filter(lines, _ends_a_sentence)),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\s\p{L}\p{M}]"),
        "n_odd_words": count_matches(r"""[^\s\p{L}\p{M}.,;:?'"()-]\S*+(?<!\p{L}!)"""),
        "n_short_words": count_matches(r" \p{Ll}{1,3}+(?= )"),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized_df.select("doc_id", "text", *count_columns)


def _ends_a_sentence(line: Column) -> Column:
    return F.right(line, lit(4)).rlike(r"""[\p{L}\p{N})][.?!]["']?\s*$""")


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    slices = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("place")
    return sort_array(arrays_zip(*slices, positions))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_equal(left: Column, right: Column) -> Column:
        first, second, third = (
            left[f"word{n}"] == right[f"word{n}"] for n in (1, 2, 3)
        )
        return third & second & first

    repeated = F.filter(
        trigrams,
        lambda x, i: is_equal(x, get(trigrams, i - 1))
        | is_equal(x, get(trigrams, i + 1)),
    )
    positions = transform(
        repeated["place"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        max_iterations: int = 100,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on document counts per vote pattern."""
        model = cls(0.5, (_PRIOR_ACCURACY,) * n_rules, (_PRIOR_ACCURACY,) * n_rules)
        for _ in range(max_iterations):
            good_counts = {
                votes: n * model.posterior(votes) for votes, n in pattern_counts.items()
            }
            bad_counts = {
                votes: n - good_counts[votes] for votes, n in pattern_counts.items()
            }
            previous_model, model = model, cls(
                (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
                tuple(
                    _estimate_accuracy(good_counts, rule, GOOD)
                    for rule in range(n_rules)
                ),
                tuple(
                    _estimate_accuracy(bad_counts, rule, BAD) for rule in range(n_rules)
                ),
            )
            if math.dist(previous_model._parameters(), model._parameters()) < 1e-6:
                break
        return model

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good, given its votes."""
        log_ratio = sum(
            self._evidence(rule, vote) for rule, vote in enumerate(votes) if vote
        )
        return 1 / (1 + math.exp(-log_ratio) * (1 / self.good_share - 1))

    def probability(self, votes: Column) -> Column:
        """Return ``posterior`` as a Spark expression over an array column of votes."""
        log_ratio = sum(
            when(votes[rule] == GOOD, self._evidence(rule, GOOD))
            .when(votes[rule] == BAD, self._evidence(rule, BAD))
            .otherwise(0.0)
            for rule in range(len(self.right_on_good))
        )
        return 1 / (1 + exp(-log_ratio) * (1 / self.good_share - 1))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.right_on_good, *self.right_on_bad

    def _evidence(self, rule: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio, or 0 if the rule performs worse than chance."""
        sensitivity = self.right_on_good[rule]
        specificity = self.right_on_bad[rule]
        if vote == GOOD:
            return max(math.log(sensitivity / (1 - specificity)), 0.0)
        return min(math.log((1 - sensitivity) / specificity), 0.0)


def _estimate_accuracy(
    counts: Mapping[tuple[int, ...], float], rule: int, label: int
) -> float:
    n_correct = sum(n for votes, n in counts.items() if votes[rule] == label)
    n_votes = sum(n for votes, n in counts.items() if votes[rule] != ABSTAIN)
    return (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (n_votes + _PRIOR_VOTES)
