"""Gibbs sampling of seating arrangements in a hierarchical Pitman-Yor process (Teh, ACL 2006).

In Chinese restaurant process terms, each context is a restaurant, each token that follows it is a
customer, and the token's word type is its dish. Each table adds one customer to the parent
restaurant shared by all contexts. Predictions depend only on the number of tables per dish, so
those counts are sampled directly (Chen, Du and Buntine, 2011). They are conditionally independent
given the parent's dish probabilities and one auxiliary gamma variable per restaurant, so any number
of tasks can sample them in parallel.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from acervo.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
)

_MAX_EXACT_CUSTOMERS = 512
_CONCENTRATIONS = np.geomspace(0.01, 1e7, 91)
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def sample_table_counts(
    customers: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count t per dish, with probability proportional to S(customers, t) rate^t.

    S is the generalised Stirling number, the total weight of all ways to seat the customers at t
    tables. The distribution is log-concave with variance below its mode, so the mass beyond six
    standard deviations from the mode is negligible.
    """
    rate = np.maximum(rate, 1e-30, dtype=np.float64)
    mode = np.ones_like(customers)
    upper = customers.copy()
    while len(active := np.flatnonzero(mode < upper)):
        mid = (mode[active] + upper[active]) // 2
        is_increasing = (
            rate[active] * _get_stirling_ratio(customers[active], mid, discount) > 1
        )
        mode[active[is_increasing]], upper[active[~is_increasing]] = (
            mid[is_increasing] + 1,
            mid[~is_increasing],
        )
    radius = (6 * np.sqrt(mode)).astype(np.int64) + 4
    min_tables = np.maximum(mode - radius, 1)
    sizes = np.minimum(mode + radius, customers) - min_tables + 1

    samples = np.empty_like(customers)
    for batch in bounded_slices(sizes, 1 << 18):
        dish_ids = sizes_to_row_indices(sizes[batch])
        tables = concat_ranges(min_tables[batch], sizes[batch])
        ratio = _get_stirling_ratio(
            customers[batch][dish_ids], np.maximum(tables - 1, 1), discount
        )
        dish_starts = sizes_to_offsets(sizes[batch])[:-1]
        prob_ratios = rate[batch][dish_ids] * ratio
        prob_ratios[dish_starts] = 1
        gumbel_scores = np.cumsum(np.log(prob_ratios)) - np.log(
            rng.standard_exponential(len(tables))
        )
        is_max = (
            gumbel_scores == np.maximum.reduceat(gumbel_scores, dish_starts)[dish_ids]
        )
        samples[batch][dish_ids[is_max]] = tables[is_max]
    return samples


def histogram(values: np.ndarray) -> np.ndarray:
    """Return a two-row array of the distinct values and their counts."""
    return np.stack(np.unique(values, return_counts=True))


def sample_concentration(
    customers: np.ndarray, tables: np.ndarray, discount: float, rng: np.random.Generator
) -> float:
    """Sample the restaurants' shared concentration parameter under a log-uniform grid prior."""
    return _sample_concentration_from_histograms(
        histogram(customers), histogram(tables), discount, rng
    )


@dataclass(frozen=True)
class SeatingState:
    """Global parameters of one sample. `unseen_weight` is the weight of a dish with no customers."""

    discount: float
    concentration: float
    unseen_weight: float
    total_weight: float

    def new_table_weight(self, context_tables: np.ndarray) -> np.ndarray:
        return self.concentration + self.discount * context_tables

    def dish_weight(
        self, parent_customers: np.ndarray, parent_tables: np.ndarray
    ) -> np.ndarray:
        return parent_customers - self.discount * parent_tables + self.unseen_weight

    def predict(
        self, bigram: np.ndarray, context: np.ndarray, dish: np.ndarray
    ) -> np.ndarray:
        """Return P(dish | context) from (customers, tables) counts; `dish` holds the parent's."""
        backoff = (
            self.new_table_weight(context[1])
            * self.dish_weight(*dish)
            / self.total_weight
        )
        return (bigram[0] - self.discount * bigram[1] + backoff) / (
            self.concentration + context[0]
        )


@dataclass(frozen=True)
class SweepParameters:
    """Parameters shared by all word groups in one sweep. The seed makes task retries deterministic.

    The parent's dish probabilities are a single Dirichlet sample, drawn in two stages: each group's
    share of the total mass, then each word's share within its group.
    """

    seating: SeatingState
    group_shares: np.ndarray
    seed: int

    def of_group(
        self,
        group: int,
        context_tables: np.ndarray,
        parent_customers: np.ndarray,
        parent_tables: np.ndarray,
    ) -> np.ndarray:
        """Sample two rows: each word's new-table rate as a context and its probability as a dish."""
        rng = np.random.default_rng([self.seed, 0, group])
        seating = self.seating
        aux_gamma = rng.standard_gamma(
            seating.new_table_weight(context_tables) / seating.discount
        )
        shares = rng.standard_gamma(
            seating.dish_weight(parent_customers, parent_tables)
        )
        parent_probs = self.group_shares[group] * shares / shares.sum()
        return np.array([seating.discount * aux_gamma, parent_probs], np.float32)

    def tables(
        self, seed_key: Sequence[int], customers: np.ndarray, rate: np.ndarray
    ) -> np.ndarray:
        """Sample table counts for a batch of bigrams. `seed_key` must be unique to the batch."""
        rng = np.random.default_rng([self.seed, 1, *seed_key])
        return sample_table_counts(customers, rate, self.seating.discount, rng)


class GibbsChain:
    """The part of the sampler that operates on per-group aggregates and keeps no per-word state.

    `customer_hist` is the `histogram` of restaurant sizes, and `n_words` the word count per group.
    """

    def __init__(
        self, customer_hist: np.ndarray, n_words: np.ndarray, discount: float, seed: int
    ):
        self._customers = customer_hist
        self._n_words = n_words
        self._discount = discount
        self._base = 1 / (n_words.sum() + 1)
        self._rng = np.random.default_rng(seed)
        self._new_parent_table = 1 + discount * n_words.sum()

    def parent_conditions(self) -> tuple[float, int]:
        """Draw the rate and seed that the groups use to sample their parent table counts."""
        table_rate = self._discount * self._rng.gamma(
            self._new_parent_table / self._discount
        )
        return table_rate * self._base, int(self._rng.integers(1 << 62))

    def advance(
        self,
        table_hist: np.ndarray,
        parent_customers: np.ndarray,
        parent_tables: np.ndarray,
    ) -> SweepParameters:
        """Sample the concentrations and return the parameters for the next sweep.

        `table_hist` is the `histogram` of table counts per restaurant. `parent_customers` and
        `parent_tables` are each group's counts in the parent restaurant.
        """
        rng, discount = self._rng, self._discount
        parent_concentration = sample_concentration(
            parent_customers.sum(keepdims=True),
            parent_tables.sum(keepdims=True),
            discount,
            rng,
        )
        self._new_parent_table = parent_concentration + discount * parent_tables.sum()
        concentration = _sample_concentration_from_histograms(
            self._customers, table_hist, discount, rng
        )
        unseen_weight = self._new_parent_table * self._base
        seating = SeatingState(
            discount,
            concentration,
            unseen_weight,
            parent_concentration + parent_customers.sum(),
        )
        weights = (
            parent_customers - discount * parent_tables + unseen_weight * self._n_words
        )
        shares = rng.dirichlet(np.append(weights, unseen_weight))[:-1]
        return SweepParameters(seating, shares, int(rng.integers(1 << 62)))


def _sample_concentration_from_histograms(
    customer_hist: np.ndarray,
    table_hist: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> float:
    def sum_log_rising_factorials(base: np.ndarray, hist: np.ndarray) -> np.ndarray:
        values, counts = hist[:, hist[0] > 1]
        return (
            _log_gamma(base[:, None] + values) - _log_gamma(base[:, None] + 1)
        ) @ counts

    log_likelihood = sum_log_rising_factorials(
        _CONCENTRATIONS / discount, table_hist
    ) - sum_log_rising_factorials(_CONCENTRATIONS, customer_hist)
    return float(
        _CONCENTRATIONS[
            np.argmax(log_likelihood + rng.gumbel(size=len(log_likelihood)))
        ]
    )


def _get_stirling_ratio(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return S(customers, tables + 1) / S(customers, tables)."""
    exact, tables_per_customer, scaled_ratios = _build_stirling_ratio_tables(discount)
    ratio = exact[
        np.minimum(customers, _MAX_EXACT_CUSTOMERS),
        np.minimum(tables, _MAX_EXACT_CUSTOMERS),
    ]
    large = np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)
    ratio[large] = (
        np.interp(tables[large] / customers[large], tables_per_customer, scaled_ratios)
        / tables[large]
    )
    return ratio


@cache
def _build_stirling_ratio_tables(
    discount: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precompute exact ratios for small customer counts and the saddle-point limit for large ones.

    In that limit, the table count times the ratio depends only on the number of tables per customer.
    """
    exact = np.zeros((_MAX_EXACT_CUSTOMERS + 1, _MAX_EXACT_CUSTOMERS + 1))
    log_stirling = np.zeros(1)
    for n_seated in range(1, _MAX_EXACT_CUSTOMERS):
        log_existing = log_stirling + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
        exact[n_seated + 1, 1 : n_seated + 1] = np.exp(np.diff(log_stirling))
    odds = np.geomspace(1e15, 1e-9, 4000)
    log_complement = -discount * np.log1p(odds)
    return (
        exact,
        np.expm1(-log_complement) / (discount * odds),
        -np.expm1(log_complement) / discount,
    )
