"""A two-state linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised over chains.

The score of a label sequence is the sum of the emissions of its positive items, plus ``coupling`` for each adjacent
pair with the same label. With two states, every forward and backward message reduces to a single log-odds value.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from turnwire.llm.batches import explode_indices


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of being positive. ``offsets`` holds the chain boundaries."""
        emissions = features @ self.weights + self.bias
        forward, backward = _forward_backward(emissions, offsets, self.coupling)
        return _sigmoid(forward + backward - emissions)


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    prior_bias: float,
    ridge: float,
) -> ChainCrf:
    """Maximise the conditional likelihood under a Gaussian prior centred on zero weights and bias ``prior_bias``."""
    has_next = np.ones(len(labels), bool)
    has_next[offsets[offsets > 0] - 1] = False
    pair_starts = np.flatnonzero(has_next)
    n_agreements = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])
    prior_mean = np.append(np.zeros(features.shape[1]), [prior_bias, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[:-2] + params[-2]
        coupling = params[-1]
        deviation = params - prior_mean
        forward, backward = _forward_backward(emissions, offsets, coupling)
        log_partition = np.logaddexp(forward, coupling * has_next).sum()
        loss = (
            log_partition
            - emissions @ labels
            - coupling * n_agreements
            + ridge * deviation @ deviation / 2
        )
        residuals = _sigmoid(forward + backward - emissions) - labels
        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        n_expected = _sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()
        return (
            loss,
            np.append(
                residuals @ features, [residuals.sum(), n_expected - n_agreements]
            )
            + ridge * deviation,
        )

    best_params = _minimise_lbfgs(objective, prior_mean)
    return ChainCrf(best_params[:-2], float(best_params[-2]), float(best_params[-1]))


def _forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages as log-odds. Both include the item's own emission."""
    lengths = np.diff(offsets)
    transitions = np.broadcast_to(
        _clipped_odds(coupling * np.eye(2))[..., None], (2, 2, len(emissions))
    )
    return (
        _forward(emissions, lengths, transitions),
        _forward(emissions[::-1], lengths[::-1], transitions)[::-1],
    )


def _forward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward messages. ``transitions[s, t, i]`` is the weight of label t at item i following label s.

    Each recursion marginalises out every other item, halving the chain length, so a million items take twenty passes.
    """
    if not len(emissions):
        return emissions
    _, positions = explode_indices(lengths)
    odd = np.flatnonzero(positions & 1)
    even = np.flatnonzero(~positions & 1)
    incoming = transitions.take(odd - 1, axis=2)
    outgoing = transitions.take(odd, axis=2)
    merged = (
        incoming[:, :1] * outgoing[0]
        + _clipped_odds(emissions[odd - 1]) * incoming[:, 1:] * outgoing[1]
    )

    messages = np.zeros(len(emissions))
    messages[odd] = _forward(
        emissions[odd], lengths // 2, merged / merged.sum(axis=(0, 1))
    )
    from_negative, from_positive = transitions.take(even, axis=2)
    negative, positive = (
        from_negative
        + _clipped_odds(np.where(positions[even], messages[even - 1], 0))
        * from_positive
    )
    messages[even] = emissions[even] + np.log(positive / negative)
    return messages


def _clipped_odds(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to odds, clipped so products cannot overflow. Float64 probabilities saturate well before."""
    return np.exp(np.clip(log_odds, -300, 300))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run backtracking L-BFGS on a strictly convex objective until five steps reduce the loss by less than 0.1%."""
    loss, gradient = objective(params)
    history = deque(maxlen=20)
    recent_losses = deque([np.inf], maxlen=6)
    while (
        recent_losses[0] - loss > 1e-3 * max(loss, 1) and np.abs(gradient).max() > 1e-4
    ):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
        recent_losses.append(loss)
    return params
