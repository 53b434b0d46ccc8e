"""Label model that estimates each rule's accuracy from agreement between rules, without labels.

Implements Dawid and Skene, "Maximum likelihood estimation of observer error-rates using
the EM algorithm" (1979). Votes are conditionally independent given the document's true class. Each
rule has separate accuracies for good and bad documents, because a rule that detects one type of
low-quality content passes all other types. Abstentions contribute no evidence.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their strength as a pseudo-count of documents. They break the symmetry between the two
# classes, and determine the estimates when the corpus is tiny or has no bad documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.3
PRIOR_PSEUDO_COUNT = 20

MAX_ITERATIONS = 1000
TOLERANCE = 1e-7


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float = PRIOR_ACCURACY_ON_GOOD
    on_bad: float = PRIOR_ACCURACY_ON_BAD

    def evidence(self, vote: int) -> float:
        """Return a vote's log-likelihood ratio for "good", or 0 if the rule is no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


class LabelModel(NamedTuple):
    """The fraction of good documents and the per-rule accuracies, in the same order as the votes."""

    good_share: float
    accuracies: Sequence[RuleAccuracy]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation, given the document count per vote pattern.

        Convergence is slow only when many accuracies fit the votes equally well, in which case any
        of them is acceptable.
        """
        model = cls(PRIOR_GOOD_SHARE, [RuleAccuracy()] * num_rules)
        for _ in range(MAX_ITERATIONS):
            model, prev_model = model._improved(pattern_counts), model
            if math.dist(model._numbers(), prev_model._numbers()) < TOLERANCE:
                break
        return model

    def log_odds(self, votes: Sequence[int] = ()) -> float:
        """Return the log odds that a document is good given `votes`, or the prior without votes."""
        prior = math.log(self.good_share / (1 - self.good_share))
        return prior + sum(map(RuleAccuracy.evidence, self.accuracies, votes))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.log_odds())
        for rule_index, accuracy in enumerate(self.accuracies):
            evidence_by_vote = F.lit(
                [accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence_by_vote[votes[rule_index] - BAD]
        return (1 + F.tanh(log_odds / 2)) / 2

    def _numbers(self) -> list[float]:
        return [
            self.good_share,
            *(rate for accuracy in self.accuracies for rate in accuracy),
        ]

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> "LabelModel":
        # Expected counts of good and bad documents per rule and vote.
        good_counts = [defaultdict(float) for _ in self.accuracies]
        bad_counts = [defaultdict(float) for _ in self.accuracies]
        total_good = 0.0
        for votes, num_documents in pattern_counts.items():
            expected_good = (
                num_documents * (1 + math.tanh(self.log_odds(votes) / 2)) / 2
            )
            total_good += expected_good
            for rule_index, vote in enumerate(votes):
                good_counts[rule_index][vote] += expected_good
                bad_counts[rule_index][vote] += num_documents - expected_good
        accuracies = [
            RuleAccuracy(
                _smoothed_rate(
                    good_by_vote[GOOD], good_by_vote[BAD], PRIOR_ACCURACY_ON_GOOD
                ),
                _smoothed_rate(
                    bad_by_vote[BAD], bad_by_vote[GOOD], PRIOR_ACCURACY_ON_BAD
                ),
            )
            for good_by_vote, bad_by_vote in zip(good_counts, bad_counts)
        ]
        total_bad = sum(pattern_counts.values()) - total_good
        return LabelModel(
            _smoothed_rate(total_good, total_bad, PRIOR_GOOD_SHARE), accuracies
        )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + PRIOR_PSEUDO_COUNT * prior) / (
        successes + failures + PRIOR_PSEUDO_COUNT
    )
