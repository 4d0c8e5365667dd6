"""Rule-based quality filtering with an unsupervised label model (Dawid and Skene, 1979).

Each rule votes good or bad on a text, or abstains. Expectation-maximization uses the agreement between rules to
estimate each rule's vote distribution on good and bad texts, and texts are filtered on the posterior probability. No
individual rule is required to pass.

Only built-in Spark functions run on the executors.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    select_id_and_text,
    let,
)
from tallyloom.session import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_TOLERANCE = 1e-7
_PRIOR_PSEUDOCOUNT = 4


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates over the ``compute_text_metrics`` columns.

    ``bad`` takes precedence. The rule abstains if neither predicate is true.
    """

    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "symbols": Rule(bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    "repeated_phrases": Rule(
        bad="n_repeat_words > 0.5 * n_words", good="n_repeat_words < 0.3 * n_words"
    ),
    "repeated_lines": Rule(bad="n_dup_lines > 0.4 * n_lines"),
    "plain_words": Rule(
        bad="n_plain_words < 0.8 * n_words", good="n_plain_words > 0.9 * n_words"
    ),
    "letters": Rule(
        bad="n_letters < 0.85 * word_chars", good="n_letters > 0.9 * word_chars"
    ),
    "shouting": Rule(bad="n_capitals > 0.4 * n_letters and n_words > 3"),
    "word_length": Rule(
        bad="n_words = 0 or word_chars not between 3 * n_words and 12 * n_words"
    ),
    "finished_lines": Rule(
        bad="n_finished_lines < 0.3 * n_lines", good="n_finished_lines > 0.8 * n_lines"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each rule's vote probabilities on good and bad texts."""

    good_share: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        correct = [
            p_good * good_probs[GOOD] + p_bad * bad_probs[BAD]
            for good_probs, bad_probs in zip(self.on_good, self.on_bad)
        ]
        incorrect = [
            p_good * good_probs[BAD] + p_bad * bad_probs[GOOD]
            for good_probs, bad_probs in zip(self.on_good, self.on_bad)
        ]
        return [
            p_correct / (p_correct + p_incorrect)
            for p_correct, p_incorrect in zip(correct, incorrect)
        ]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio, its contribution to the log odds that the text is good."""
        return math.log(self.on_good[rule_index][vote] / self.on_bad[rule_index][vote])

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the quality rules. All metrics are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and lines without a word are ignored.

    - ``n_words``; ``word_chars`` (total word length); ``n_plain_words`` (alphanumeric with ordinary punctuation)
    - ``n_symbols`` (any of ``#*$%&|<>``); ``n_letters`` (including digits); ``n_capitals``
    - ``n_lines``; ``n_dup_lines`` (duplicates of an earlier line); ``n_finished_lines`` (with terminal punctuation)
    - ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text)
    """
    text = F.col("text")
    tokenized_df = select_id_and_text(docs_df).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    plain_word_pattern = rf"(?<![^{WHITESPACE_CHARS}])\p{{P}}?+[\p{{L}}\p{{N}}][\p{{L}}\p{{M}}\p{{N}}'’-]*+\p{{P}}{{0,2}}+(?![^{WHITESPACE_CHARS}])"
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_triples(F.col("words")),
        "n_plain_words": F.regexp_count(text, F.lit(plain_word_pattern)),
        "n_letters": F.length(F.concat_ws("", "words"))
        - _count_characters(text, rf"^\p{{L}}\p{{M}}\p{{N}}{WHITESPACE_CHARS}"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_finished_lines": F.size(
            F.filter("lines", lambda line: F.right(line, F.lit(3)).rlike("[.!?。]"))
        ),
    }
    return tokenized_df.select(
        "doc_id",
        *alias_columns({name: count.cast("bigint") for name, count in counts.items()}),
    )


def apply_quality_rules(
    docs_df: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``base_failed``, ``kept``, ``quality_probability`` and ``votes``.

    A text fails the base check if it has fewer than ``MIN_WORDS`` words (including null or empty text) or if more than
    ``MAX_REPEAT_PERCENT`` of its words are repeated. Any other text is kept if its probability is at least
    ``threshold``. The model is fitted on the votes of all rows, including duplicates. It finds two classes even in an
    entirely clean corpus, so a text with no ``BAD`` votes is kept regardless of its probability.

    Metrics cover the full text of every row, including rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    metrics_df = materialize(compute_text_metrics(docs_df), "measures")
    votes = [rule.vote() for rule in rules.values()]
    # Safe to collect: there are at most 3 ** MAX_RULES vote patterns, regardless of corpus size.
    pattern_counts = (
        metrics_df.groupBy(F.array(*votes).alias("votes")).count().collect()
    )
    model = fit_label_model(
        {tuple(row["votes"]): row["count"] for row in pattern_counts}, len(rules)
    )

    log_likelihood_ratios = (
        F.array(
            *(
                F.lit(model.evidence(rule_index, label))
                for label in (BAD, ABSTAIN, GOOD)
            )
        )[vote - BAD]
        for rule_index, vote in enumerate(votes)
    )
    probability = 1 / (
        1 + F.exp(-sum(log_likelihood_ratios, F.lit(model.prior_log_odds())))
    )
    num_words = F.col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed
            & ((probability >= threshold) | ~F.array_contains(F.array(*votes), BAD)),
            "quality_probability": probability,
            "votes": F.struct(*alias_columns(dict(zip(rules, votes)))),
        }
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the label model to vote pattern counts by running EM to convergence from a soft majority vote."""
    sorted_patterns = sorted(pattern_counts.items())
    posteriors = [_logistic(sum(votes)) for votes, _ in sorted_patterns]
    while True:
        good_weights = [
            (votes, count * p_good)
            for (votes, count), p_good in zip(sorted_patterns, posteriors)
        ]
        bad_weights = [
            (votes, count * (1 - p_good))
            for (votes, count), p_good in zip(sorted_patterns, posteriors)
        ]
        good_prior = (sum(weight for _, weight in good_weights) + 1) / (
            sum(pattern_counts.values()) + 2
        )
        model = LabelModel(
            good_prior,
            _vote_probabilities(good_weights, num_rules, GOOD),
            _vote_probabilities(bad_weights, num_rules, BAD),
        )
        log_odds = [
            model.prior_log_odds() + sum(map(model.evidence, range(num_rules), votes))
            for votes, _ in sorted_patterns
        ]
        previous, posteriors = posteriors, list(map(_logistic, log_odds))
        if all(abs(new - old) < _TOLERANCE for new, old in zip(posteriors, previous)):
            return model


def _vote_probabilities(
    weighted_votes: list[tuple[tuple[int, ...], float]], num_rules: int, label: int
) -> list[dict[int, float]]:
    """Estimate each rule's vote distribution for one class.

    Pseudocounts biased toward the correct vote keep the two classes distinguishable.
    """
    pseudocounts = {
        label: 0.6 * _PRIOR_PSEUDOCOUNT,
        ABSTAIN: 0.3 * _PRIOR_PSEUDOCOUNT,
        -label: 0.1 * _PRIOR_PSEUDOCOUNT,
    }
    counts_by_rule = [dict(pseudocounts) for _ in range(num_rules)]
    for votes, weight in weighted_votes:
        for counts, vote in zip(counts_by_rule, votes):
            counts[vote] += weight
    return [
        {vote: weight / sum(counts.values()) for vote, weight in counts.items()}
        for counts in counts_by_rule
    ]


def _logistic(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"[{character_class}]+"), 0))
    )


def _words_in_repeated_triples(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are sorted by hash to discard unique ones, then the remaining candidates are sorted by their words. The
    first sort uses plain integers that pack the hash into the high 32 bits and the position into the low 32 bits.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32)
        + start,
    )
    hash_matches = _filter_duplicate_keys(
        packed_keys, lambda packed: F.shiftright(packed, 32)
    )
    candidate_starts = F.transform(
        hash_matches, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )
    candidate_trigrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("triple"), start.alias("start")
        ),
    )
    repeated_trigrams = _filter_duplicate_keys(
        candidate_trigrams, lambda item: item["triple"]
    )
    covered_positions = F.flatten(
        F.transform(
            repeated_trigrams, lambda item: F.sequence(item["start"], item["start"] + 2)
        )
    )
    return F.when(F.size(words) < 3, 0).otherwise(
        F.size(F.array_distinct(covered_positions))
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. ``key`` must be the items' leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            ),
        )

    return let(F.sort_array(items), keep_duplicates)
