"""Chinese restaurant representation of a Pitman-Yor process, vectorised over dishes.

The table count per dish is a sufficient statistic for a seating arrangement. Given one auxiliary gamma variable per
restaurant and each dish's parent probability, the counts are conditionally independent, so a Gibbs step can sample
them in parallel across machines. See Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney" (2006).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import run_boundaries

# Use exact Stirling numbers for dishes with up to this many customers, and a saddle-point approximation above it.
_EXACT_CUSTOMERS = 256
_BISECTIONS = 50


@dataclass(frozen=True)
class PitmanYor:
    """A Pitman-Yor process. The parent distribution gets a pseudo-count of `strength` plus `discount` per table."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError("the discount must be in (0, 1) and the strength positive")

    def mass(self, customers, tables, total_tables, parent_prob):
        """Return a dish's unnormalised predictive probability, given its probability under the parent distribution."""
        return (
            customers
            - self.discount * tables
            + (self.strength + self.discount * total_tables) * parent_prob
        )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a dish's predictive probability. An empty restaurant backs off to `parent_prob`."""
        return self.mass(customers, tables, total_tables, parent_prob) / (
            self.strength + total_customers
        )

    def draw_openness(self, total_tables, rng: np.random.Generator):
        """Sample a restaurant's auxiliary variable. Multiply it by a dish's parent probability to get the table weight."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count t for each dish with c customers, with P(t) proportional to Stirling(c, t) * weight^t."""
        tables = np.minimum(customers, 1)
        log_weights = np.log(np.maximum(weights, 1e-300))
        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= _EXACT_CUSTOMERS)
        )
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices], kind="stable")
        ]
        log_stirling = self.log_stirling(int(customers[exact_indices].max(initial=1)))
        for start, end in zip(*run_boundaries(customers[exact_indices])):
            dishes = exact_indices[start:end]
            support = np.arange(1, customers[dishes[0]] + 1)
            logits = (
                log_stirling[len(support), support]
                + log_weights[dishes, None] * support
            )
            cumulative = np.cumsum(
                np.exp(logits - logits.max(axis=1, keepdims=True)), axis=1
            )
            tables[dishes] += (
                cumulative < cumulative[:, -1:] * rng.random((len(dishes), 1))
            ).sum(axis=1)

        approx_indices = np.flatnonzero(customers > _EXACT_CUSTOMERS)
        tables[approx_indices] += rng.binomial(
            customers[approx_indices] - 1,
            self._table_share(customers[approx_indices], log_weights[approx_indices]),
        )
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Return log generalised Stirling numbers: [c, t] is the log total weight of seating c customers at t tables."""
        log_values = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_values[1, 1] = 0
        for n in range(1, max_customers):
            tables = np.arange(1, n + 1)
            log_values[n + 1, tables] = log_values[n, tables] + np.log(
                n - self.discount * tables
            )
            log_values[n + 1, tables + 1] = np.logaddexp(
                log_values[n + 1, tables + 1], log_values[n, tables]
            )
        return log_values

    def _table_share(
        self, customers: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected tables per customer, w (1 - (1 - z)^d) / (d c), where z solves w z (1 - z)^(d - 1) = c."""
        low = np.full(len(customers), -100.0)
        high = np.full(len(customers), 500.0)
        for _ in range(_BISECTIONS):
            logit = (low + high) / 2
            log_z = -np.logaddexp(0, -logit)
            log_one_minus_z = -np.logaddexp(0, logit)
            is_above_root = log_weights + log_z + (
                self.discount - 1
            ) * log_one_minus_z > np.log(customers)
            low = np.where(is_above_root, low, logit)
            high = np.where(is_above_root, logit, high)
        return np.minimum(
            -np.expm1(self.discount * log_one_minus_z)
            * np.exp(log_weights)
            / (self.discount * customers),
            1,
        )
