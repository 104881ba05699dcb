"""Interpretable decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the rows that no earlier rule covers, one threshold at a time by
FOIL's information gain, and pruned on the other third. This is the core of RIPPER (Cohen, "Fast
Effective Rule Induction", 1995). A decision list compiles to one Spark ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from emberlake.functions.names import named, quote_identifier
from emberlake.runtime import checkpoint_with_metrics

MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above``, else ``feature <= value``. Null and NaN match neither."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"

    def sql(self) -> str:
        """Return the predicate as a Spark SQL expression."""
        return f"nanvl(double({quote_identifier(self.feature)}), NULL) {'>' if self.above else '<='} {self.value!r}D"

    def holds(self, pdf: pd.DataFrame) -> np.ndarray:
        """Evaluate the predicate on a pandas DataFrame and return a boolean mask."""
        values = pdf[self.feature].to_numpy()
        return values > self.value if self.above else values <= self.value


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with its coverage and precision on training rows no earlier rule covers."""

    thresholds: tuple[Threshold, ...]
    n_covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))

    def condition(self) -> Column:
        """Return a boolean column that is true for rows matching the rule."""
        return expr(" AND ".join(threshold.sql() for threshold in self.thresholds))


def first_match(conditions: Sequence[tuple[str, Column]]) -> Column:
    """Return the name of the first matching condition, or null if none matches."""
    case = when(lit(False), lit(None).cast("string"))
    for name, condition in conditions:
        case = case.when(condition, name)
    return case


def learn_rules(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    min_covered: int = 3,
    min_precision: float = 0.8,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that predict where ``target`` is true.

    Rows with a null target are ignored. Empty or single-class input yields no rules.

    Args:
        max_training_rows: Larger inputs are downsampled to this size using a seeded hash of
            all columns, so the sample is independent of partitioning.
        min_covered: Minimum number of true positives per rule.
        min_precision: Minimum precision per rule, both overall and on the holdout set.
    """
    feature_columns = [
        named(name).cast("double").alias(f"x{i}") for i, name in enumerate(features)
    ]
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "*"), 1)
    hashed_df, metrics = checkpoint_with_metrics(
        df.where(target.isNotNull()).select(
            sample_hash.alias("lot"), target.alias("y"), *feature_columns
        ),
        n=count("*"),
    )
    # Pre-filter on a hash cutoff derived from the row count, so fewer rows reach the single-partition limit.
    candidates_df = hashed_df.where(
        col("lot") <= (1.1 * max_training_rows + 100) / max(metrics["n"], 1) * 2.0**63
    )
    sample = (
        candidates_df.orderBy(*hashed_df.columns)
        .limit(max_training_rows)
        .toArrow()
        .to_pandas()
    )
    labels, holdout = sample["y"].to_numpy(bool), sample["lot"].to_numpy() % 3 == 0
    pdf = sample.drop(columns=["lot", "y"]).set_axis(list(features), axis=1)
    rules = []
    while labels.sum() >= min_covered:
        unpruned = _grow_rule(pdf[~holdout], labels[~holdout])
        thresholds = _prune_rule(unpruned, pdf[holdout], labels[holdout])
        covered = _matches_all(thresholds, pdf)
        is_precise = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & holdout)
        )
        if not thresholds or labels[covered].sum() < min_covered or not is_precise:
            break
        rules.append(
            Rule(thresholds, int(covered.sum()), float(labels[covered].mean()))
        )
        pdf, labels, holdout = pdf[~covered], labels[~covered], holdout[~covered]
    return rules


def _matches_all(thresholds: Sequence[Threshold], pdf: pd.DataFrame) -> np.ndarray:
    return np.all(
        [np.ones(len(pdf), bool), *(threshold.holds(pdf) for threshold in thresholds)],
        axis=0,
    )


def _grow_rule(pdf: pd.DataFrame, labels: np.ndarray) -> tuple[Threshold, ...]:
    """Greedily add the highest-gain threshold until only positives are covered or no split has positive gain."""
    thresholds = []
    while labels.any() and not labels.all():
        candidates = [
            split
            for name in pdf
            for split in _best_thresholds(name, pdf[name].to_numpy(), labels)
        ]
        if not candidates:
            break
        thresholds.append(max(candidates, key=lambda candidate: candidate[0])[1])
        covered = thresholds[-1].holds(pdf)
        pdf, labels = pdf[covered], labels[covered]
    return tuple(thresholds)


def _best_thresholds(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple, Threshold]]:
    """Return a feature's best positive-gain split per direction, scored by gain with relative gap as tiebreaker."""
    finite = np.isfinite(values)
    unique_values, inverse = np.unique(values[finite], return_inverse=True)
    if len(unique_values) < 2:
        return []
    cum_rows = np.bincount(inverse).cumsum()
    cum_positives = np.bincount(inverse, labels[finite]).cumsum()
    candidates = []
    for above in (True, False):
        n_rows, n_positives = (
            (cumsum[-1] - cumsum if above else cumsum)[:-1]
            for cumsum in (cum_rows, cum_positives)
        )
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        split_idx = gains.argmax()
        low, high = unique_values[split_idx : split_idx + 2].tolist()
        if gains[split_idx] > 1e-9:
            score = (gains[split_idx], (high - low) / (abs(high) + abs(low)))
            candidates.append(
                (score, Threshold(feature, above, _round_split_value(low, high)))
            )
    return candidates


def _round_split_value(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    margin = (high - low) / 4
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in candidates if low + margin <= value < high - margin), low
    )


def _prune_rule(
    thresholds: tuple[Threshold, ...], pdf: pd.DataFrame, labels: np.ndarray
) -> tuple[Threshold, ...]:
    """Return the shortest rule prefix that maximizes true positives minus false positives on the holdout set."""

    def score_prefix(length: int) -> int:
        covered = _matches_all(thresholds[:length], pdf)
        return 2 * labels[covered].sum() - covered.sum()

    return thresholds[: max(range(1, len(thresholds) + 1), key=score_prefix, default=0)]
