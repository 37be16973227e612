"""A hidden Markov model over integer-encoded symbols, vectorized across batches of sequences."""

from dataclasses import dataclass

import numpy as np

from fillscope.llm.ragged import TimeMajorLayout, lengths_to_segment_ids

# Additive smoothing applied to every expected count to avoid zero probabilities.
PSEUDO_COUNT = 0.01
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``initial[state]``, ``transition[from, to]`` and ``emission[symbol, state]``.

    Methods take the concatenated symbols of non-empty sequences and the length of each sequence.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_weights(cls, weights: np.ndarray) -> "HiddenMarkovModel":
        """Initialize a model with sticky states and emissions from ``weights[symbol, state]``."""
        num_states = weights.shape[1]
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transition,
            weights / weights.sum(axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate a model from counts in the layout of ``expected_counts`` (the M-step)."""
        initial, transition, emission = np.split(
            counts + PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            initial[0] / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        layout = TimeMajorLayout(lengths)
        *_, scales = self._forward(layout, layout.pack(symbols))
        return np.bincount(
            lengths_to_segment_ids(lengths),
            np.log10(scales[layout.slots, 0]),
            len(lengths),
        )

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked in that order.

        Counts can be summed across batches, and ``from_counts`` completes the Baum-Welch iteration.
        If ``counts`` is given, it is updated in place, which avoids any work for unused symbols.
        """
        layout = TimeMajorLayout(lengths)
        symbols = layout.pack(symbols).astype(np.intp)
        state_probs, predicted, _ = self._forward(layout, symbols)
        transition_weights = np.zeros_like(self.transition)
        transition_t = self.transition.T.copy()
        # The backward pass converts the forward probabilities to posteriors in place.
        for prev_step, step in layout.steps(backward=True):
            prev_probs = state_probs[prev_step]
            posterior_ratio = state_probs[step] / predicted[step]
            transition_weights += prev_probs.T.dot(posterior_ratio)
            prev_probs *= posterior_ratio.dot(transition_t)
        num_states = len(self.initial)
        emission_indices = predicted.view(np.int64)
        np.add(
            symbols[:, None] * num_states, np.arange(num_states), out=emission_indices
        )
        if counts is None:
            counts = np.zeros((1 + num_states + len(self.emission), num_states))
        counts[0] += state_probs[layout.first].sum(axis=0)
        counts[1 : 1 + num_states] += transition_weights * self.transition
        # Unpickled arrays carry a copy of their dtype; the view avoids NumPy's slow path for them.
        np.add.at(
            counts[1 + num_states :].reshape(-1),
            emission_indices.ravel(),
            state_probs.ravel().view(np.float64),
        )
        return counts

    def _forward(
        self, layout: TimeMajorLayout, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the filtered and predicted state probabilities and the scaling factors.

        Each scaling factor is the probability of a symbol given the preceding symbols.
        """
        forward = self.emission.take(symbols, axis=0)
        predicted = np.empty_like(forward)
        scales = np.empty((len(symbols), 1))
        ones = np.ones((len(self.initial), 1))

        def update_forward(step: slice, prior: np.ndarray) -> None:
            probs = forward[step]
            probs *= prior
            probs /= probs.dot(ones, out=scales[step])

        update_forward(layout.first, self.initial)
        for prev_step, step in layout.steps():
            update_forward(
                step, forward[prev_step].dot(self.transition, out=predicted[step])
            )
        return forward, predicted, scales
