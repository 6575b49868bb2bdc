"""Weak supervision: what several unreliable rules together say about each row.

Rules vote 1 (good), -1 (bad) or 0 (abstain).  Expectation-maximisation estimates,
without labels, how often each rule is right on good and on bad rows, and from
these each row's probability of being good.  It needs only the number of rows per
combination of votes, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Before any data: the share of good rows, and how often a rule that votes is for a good and for a bad row.
# A row can be bad in one of many ways and pass the other rules, so no rule is taken to be for fewer bad rows.
GOOD = 0.8
FOR_GOOD = 0.98
FOR_BAD = 0.5
# Weight of that assumption, as a share of all rows.
PRIOR_SHARE = 0.02


@dataclass(frozen=True)
class LabelModel:
    """``good``: share of good rows.  Per rule: how often a vote is 1 on good and on bad rows."""
    good: float
    votes_good: dict[str, tuple[float, float]]

    def probability(self) -> Column:
        """Probability that a row is good, from its columns of votes."""
        return F.lit(1.0) / (1.0 + F.exp(-self.log_odds()))

    def log_odds(self) -> Column:
        total = F.lit(math.log(self.good / (1 - self.good)))
        for rule, (on_good, on_bad) in self.votes_good.items():
            total += (F.when(F.col(rule) > 0, math.log(on_good / on_bad))
                      .when(F.col(rule) < 0, math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0))
        return total


def fit_label_model(votes: DataFrame, rules: list[str], tolerance: float = 1e-5) -> LabelModel:
    """Estimate the rules' accuracies over all rows of ``votes``; a null vote abstains.

    Spark counts the rows per combination of votes, and only these counts are
    fetched.  Stops when no estimate moves by ``tolerance``.  Without rows, the
    assumptions made before any data remain.
    """
    signs = [F.coalesce(F.signum(rule), F.lit(0.0)).cast("int").alias(rule) for rule in rules]
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*signs).count().collect()]
    model = LabelModel(GOOD, {rule: (FOR_GOOD, FOR_BAD) for rule in rules})
    while patterns:
        after = _refit(model, patterns)
        moved = max(abs(x - y) for x, y in zip(_estimates(after), _estimates(model)))
        model = after
        if moved < tolerance:
            break
    return model


def _refit(model: LabelModel, patterns: list[tuple[tuple[int, ...], int]]) -> LabelModel:
    """One round: weigh each pattern by how likely it is good, then count votes anew."""
    total = sum(count for _, count in patterns)
    prior = PRIOR_SHARE * total
    good = prior * GOOD
    # Per rule and kind of row: votes for, votes in all.
    tally = {rule: [[prior * FOR_GOOD, prior], [prior * FOR_BAD, prior]] for rule in model.votes_good}
    for signs, count in patterns:
        odds = math.log(model.good / (1 - model.good))
        for sign, (on_good, on_bad) in zip(signs, model.votes_good.values()):
            if sign:
                odds += math.log(on_good / on_bad if sign > 0 else (1 - on_good) / (1 - on_bad))
        share = 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0
        good += count * share
        for sign, counts in zip(signs, tally.values()):
            for kind, weight in zip(counts, (count * share, count * (1 - share))):
                kind[0] += weight * (sign > 0)
                kind[1] += weight * (sign != 0)
    rates = {rule: (a[0] / a[1], max(FOR_BAD, b[0] / b[1])) for rule, (a, b) in tally.items()}
    return LabelModel(good / (total + prior), {rule: (max(a, b), min(a, b)) for rule, (a, b) in rates.items()})


def _estimates(model: LabelModel) -> list[float]:
    return [model.good, *(rate for rates in model.votes_good.values() for rate in rates)]
