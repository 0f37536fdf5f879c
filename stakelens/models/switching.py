"""A hidden Markov model (HMM) of validator clients, vectorised over many sequences.

The hidden state is a validator's client, which is resampled at rare, random transitions. The observations
are the classifier's per-block predictions, whose probabilities depend on the true client.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weak priors that regularise the model on small datasets: one prediction in ten is wrong, and a
# validator resamples its client once every ten million slots (four years).
PRIOR_ERROR_RATE = 0.1
PRIOR_GUESSES = 10
PRIOR_SLOTS_PER_TRANSITION = 1e7

# The fit has converged when an iteration changes every probability, and the log rate, by less than this.
TOLERANCE = 1e-3


class Sequences:
    """Block sequences concatenated into flat arrays. ``guesses`` holds predicted client indices, or -1 if missing."""

    def __init__(
        self, lengths: np.ndarray, slots: np.ndarray, guesses: np.ndarray
    ) -> None:
        self.lengths = lengths
        self.slots = slots
        self.guesses = guesses
        self.lasts = np.cumsum(self.lengths) - 1
        self.firsts = self.lasts - self.lengths + 1
        self.gaps = np.diff(self.slots.astype(float), prepend=0)
        self.gaps[self.firsts] = 0

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each time step, yield the indices of the sequences still active and the flat indices of their blocks."""
        active = np.arange(len(self.lengths))
        for step in range(self.lengths.max()):
            active = active[self.lengths[active] > step]
            yield active, self.firsts[active] + step


def normalize_weights(weights: np.ndarray) -> np.ndarray:
    """Normalise the weights to sum to 1 along the last axis."""
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SwitchingModel:
    """Parameters of the client-switching HMM.

    ``shares`` is the initial client distribution. ``picks`` is the distribution a client is resampled
    from at a transition, which occurs at ``rate`` per slot. ``confusion[true, predicted]`` is the
    emission probability of that prediction given the true client.
    """

    shares: np.ndarray
    picks: np.ndarray
    rate: float
    confusion: np.ndarray

    @classmethod
    def prior(cls, num_clients: int) -> "SwitchingModel":
        """Return a model initialised from the priors."""
        uniform = np.full(num_clients, 1 / num_clients)
        confusion = (
            np.eye(num_clients) * (1 - PRIOR_ERROR_RATE) + uniform * PRIOR_ERROR_RATE
        )
        return cls(uniform, uniform, 1 / PRIOR_SLOTS_PER_TRANSITION, confusion)

    def _picking(self, gaps: np.ndarray) -> np.ndarray:
        return -np.expm1(-self.rate * gaps)[..., None]

    def _likelihood(self, guesses: np.ndarray) -> np.ndarray:
        return np.vstack([self.confusion.T, np.ones(len(self.shares))])[guesses]

    def later(self, forward: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Propagate a client distribution (the forward message) ahead by ``gaps`` slots."""
        return forward + self._picking(gaps) * (
            forward.sum(axis=-1, keepdims=True) * self.picks - forward
        )

    def earlier(self, backward: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Propagate the per-client likelihood of later observations (the backward message) back by ``gaps`` slots."""
        return backward + self._picking(gaps) * (
            (backward * self.picks).sum(axis=-1, keepdims=True) - backward
        )

    def transfers(self, blocks: Sequences) -> np.ndarray:
        """Return each sequence's transfer matrix, proportional to P(observations, last client | first client)."""
        likelihood = self._likelihood(blocks.guesses)
        transfer = np.tile(np.eye(len(self.shares)), (len(blocks.lengths), 1, 1))
        for active, idx in blocks.steps():
            updated = (
                self.later(transfer[active], blocks.gaps[idx, None])
                * likelihood[idx, None]
            )
            transfer[active] = updated / updated.sum(axis=(1, 2), keepdims=True)
        return transfer

    def smooth(
        self, blocks: Sequences, past: np.ndarray, future: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward smoothing and return each block's posterior and one-step-ahead client distributions.

        ``past`` is the forward message at each sequence's first block and ``future`` the backward message at its last.
        """
        likelihood = self._likelihood(blocks.guesses)
        steps = [idx for _, idx in blocks.steps()][1:]
        forward = np.empty_like(likelihood)
        backward = np.empty_like(likelihood)
        forward[blocks.firsts], backward[blocks.lasts] = past, future
        for idx in steps:
            forward[idx] = self.later(
                normalize_weights(forward[idx - 1] * likelihood[idx - 1]),
                blocks.gaps[idx],
            )
        for idx in reversed(steps):
            backward[idx - 1] = self.earlier(
                normalize_weights(backward[idx] * likelihood[idx]), blocks.gaps[idx]
            )
        return normalize_weights(forward * likelihood * backward), forward

    def expected_counts(
        self,
        blocks: Sequences,
        past: np.ndarray,
        future: np.ndarray,
        is_first: np.ndarray,
    ) -> np.ndarray:
        """Run the E-step and return sufficient statistics that are additive over any partitioning of the sequences.

        ``is_first`` marks the sequences that contain their validator's first block, so each validator
        counts once in ``shares``. The statistics are the log likelihood, the expected transition count,
        the slot count, and the expected counts for ``shares``, ``picks`` and ``confusion``.
        """
        posterior, forward = self.smooth(blocks, past, future)
        log_likelihood = np.log(
            (forward * self._likelihood(blocks.guesses)).sum(axis=1)
        ).sum()
        emissions = posterior.T @ (
            blocks.guesses[:, None] == np.arange(len(self.shares))
        )
        # How much the observations raise the odds of a transition to each client in the gap before a block.
        transition_weights = posterior / forward * self.picks
        totals = (
            log_likelihood,
            transition_weights.sum(axis=1) @ (self.rate * blocks.gaps),
            blocks.gaps.sum(),
        )
        transitions = (transition_weights * self._picking(blocks.gaps)).sum(axis=0)
        return np.concatenate(
            [
                totals,
                posterior[blocks.firsts[is_first]].sum(axis=0),
                transitions,
                emissions.ravel(),
            ]
        )

    def improved(self, counts: np.ndarray) -> tuple["SwitchingModel", float]:
        """Run the M-step on :meth:`expected_counts`; return the updated model and the current model's log posterior."""
        prior = self.prior(len(self.shares))
        pseudocounts = np.vstack(
            [prior.shares, prior.picks, PRIOR_GUESSES * prior.confusion]
        )
        log_likelihood, num_transitions, num_slots = counts[:3]
        log_prior = (
            np.log(self.rate)
            - self.rate * PRIOR_SLOTS_PER_TRANSITION
            + (pseudocounts * np.log(self._rows())).sum()
        )
        rate = (num_transitions + 1) / (num_slots + PRIOR_SLOTS_PER_TRANSITION)
        return (
            self._like(rate, counts[3:] + pseudocounts.ravel()),
            log_likelihood + log_prior,
        )

    def distance(self, other: "SwitchingModel") -> float:
        """Return the largest absolute difference in any probability or in the log rate."""
        return max(
            abs(np.log(self.rate / other.rate)),
            np.abs(self._rows() - other._rows()).max(),
        )

    def extrapolated(
        self, update1: "SwitchingModel", update2: "SwitchingModel"
    ) -> "SwitchingModel":
        """Extrapolate from two consecutive EM updates of this model (SQUAREM; Varadhan and Roland, 2008)."""
        theta0, theta1, theta2 = (
            np.log(np.append(model.rate, model._rows()))
            for model in (self, update1, update2)
        )
        delta = theta1 - theta0
        curvature = theta2 - 2 * theta1 + theta0
        step_size = max(np.linalg.norm(delta) / (np.linalg.norm(curvature) + 1e-12), 1)
        # Clip each parameter to within a factor of e of the second update to prevent underflow.
        params = np.exp(
            np.clip(
                theta0 + 2 * step_size * delta + step_size**2 * curvature,
                theta2 - 1,
                theta2 + 1,
            )
        )
        return self._like(params[0], params[1:])

    def _rows(self) -> np.ndarray:
        return np.vstack([self.shares, self.picks, self.confusion])

    def _like(self, rate: float, weights: np.ndarray) -> "SwitchingModel":
        probabilities = normalize_weights(weights.reshape(-1, len(self.shares)))
        return SwitchingModel(
            probabilities[0], probabilities[1], rate, probabilities[2:]
        )


def fit_model(
    model: SwitchingModel, e_step: Callable[[SwitchingModel], np.ndarray]
) -> SwitchingModel:
    """Maximise the posterior with expectation maximisation (EM), iterating from ``model`` until convergence.

    ``e_step`` makes one pass over all sequences. After every two updates the fit tries an
    extrapolation, and accepts it only if the posterior does not decrease.
    """
    update1, _ = model.improved(e_step(model))
    while update1.distance(model) >= TOLERANCE:
        update2, baseline_score = update1.improved(e_step(update1))
        candidate = model.extrapolated(update1, update2)
        candidate_update, candidate_score = candidate.improved(e_step(candidate))
        model, update1 = (
            (candidate, candidate_update)
            if candidate_score >= baseline_score
            else (update1, update2)
        )
    return update1
