"""NumPy implementation of a GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The vocabulary has ``classes`` squared token ids: ``id // classes`` is a token's class, and ``id % classes`` is its
index within the class. `END` marks the end of a document; as an input, it starts the next one from a zero state.
"""

from typing import NamedTuple, Self

import numpy as np

from wardsight.llm.batches import sizes_to_offsets, split_into_spans

END = 0
SCORING_WINDOW_TOKENS = 4096
MAX_SAFE_LOGIT = 75


class Network(NamedTuple):
    """GRU weights, or their gradients.

    ``inputs`` (gate, token, unit) and ``recurrent`` (gate, unit, unit) feed the update, reset and candidate gates.
    ``heads`` (head, output, unit + bias) holds one softmax head per class, followed by one that predicts the class.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    heads: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, hidden_size: int) -> Self:
        """Initialize a network that predicts tokens in proportion to ``counts`` (class, member)."""
        rng = np.random.default_rng(0)
        num_classes = len(counts)
        inputs = rng.normal(0, 0.1, (3, counts.size, hidden_size))
        # Bias the update gates so that the units' initial timescales range from one token to dozens.
        inputs[0] += np.linspace(-1, 4, hidden_size)
        heads = np.zeros((num_classes + 1, num_classes, hidden_size + 1))
        heads[..., -1] = np.log(np.vstack([counts, counts.sum(axis=1)]) + 1e-9)
        recurrent = rng.normal(
            0, 0.3 / np.sqrt(hidden_size), (3, hidden_size, hidden_size)
        )
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, heads))
        )

    def blank_states(self, batch_size: int) -> np.ndarray:
        """Return zero initial hidden states for ``batch_size`` sequences."""
        return np.zeros((batch_size, self.inputs.shape[2]), self.inputs.dtype)

    def log_likelihoods(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, given their concatenated, `END`-terminated ids.

        Documents are batched longest first and scored in bounded windows, carrying the hidden state across windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[order]
        previous = np.roll(ids, 1)
        batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        state = self.blank_states(len(lengths))
        totals = np.zeros(len(lengths))
        for start, stop in split_into_spans(batch_sizes, SCORING_WINDOW_TOKENS):
            positions = [
                starts[: batch_sizes[step]] + step for step in range(start, stop)
            ]
            states = []
            for step_positions in positions:
                state, _ = self._step(
                    previous[step_positions], state[: len(step_positions)]
                )
                states.append(state)
            log_probs, _ = self._predict(
                np.concatenate(states), ids[np.concatenate(positions)]
            )
            totals += np.bincount(
                np.concatenate([order[:n] for n in batch_sizes[start:stop]]),
                log_probs,
                len(lengths),
            )
        return totals

    def gradients(
        self, previous: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Run truncated backpropagation over one window (step, batch). Return the gradients and the final state."""
        state_mask = (previous != END)[..., None].astype(state.dtype)
        states = []
        caches = []
        state_mask = state_mask.repeat(state.shape[1], axis=2)
        for tokens, step_mask in zip(previous, state_mask, strict=True):
            state, cache = self._step(tokens, state * step_mask)
            states.append(state)
            caches.append(cache)
        # Use `dtype.type`: `np.add.at` is about 30x slower with the dtype object of an unpickled array.
        d_inputs, d_recurrent, d_heads = (
            np.zeros(weights.shape, weights.dtype.type) for weights in self
        )
        _, d_states = self._predict(np.concatenate(states), targets.ravel(), d_heads)

        d_states = d_states.reshape(state_mask.shape)
        d_next = 0
        recurrent_t = self.recurrent.transpose(0, 2, 1).copy()
        d_input_proj = np.empty((3, *state_mask.shape), d_inputs.dtype)
        for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(caches))
        ):
            d_state = d_states[step] + d_next
            d_gates = d_input_proj[:, step]
            d_carry = d_state * update
            d_candidate_out = d_state - d_carry
            d_candidate = d_candidate_out * (1 - candidate * candidate)
            np.multiply(
                d_candidate_out * update, prev_state - candidate, out=d_gates[0]
            )
            np.multiply(d_candidate, reset, out=d_gates[2])
            np.multiply(d_gates[2] * hidden_proj, 1 - reset, out=d_gates[1])
            d_recurrent += prev_state.T @ d_gates
            d_next = sum(d_gates @ recurrent_t, d_carry) * state_mask[step]
            # The reset gate scales only the candidate's recurrent term, not its input term.
            d_gates[2] = d_candidate

        flat_indices = (
            previous.reshape(-1, 1).astype(np.intp) * state.shape[1]
            + np.arange(state.shape[1])
        ).ravel()
        for gate_grad, token_grads in zip(d_inputs, d_input_proj, strict=True):
            np.add.at(gate_grad.reshape(-1), flat_indices, token_grads.ravel())
        return Network(d_inputs, d_recurrent, d_heads), state

    def _step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        input_proj = self.inputs.take(tokens, axis=1)
        hidden_proj = state @ self.recurrent
        update, reset = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        return candidate + update * (state - candidate), (
            state,
            update,
            reset,
            candidate,
            hidden_proj[2],
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, d_heads: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(member | class) per target. Given ``d_heads`` to fill, add state gradients."""
        num_targets = len(targets)
        num_classes = self.heads.shape[1]
        class_ids, member_ids = np.divmod(targets, num_classes)
        # Each state feeds two heads. Sort the rows by head so that each head needs one matrix multiplication.
        order = class_ids.argsort(kind="stable")
        inverse_order = np.empty(num_targets, np.intp)
        inverse_order[order] = np.arange(num_targets)
        rows = np.ones((2 * num_targets, states.shape[1] + 1), states.dtype)
        rows[num_targets:, :-1] = states
        rows[:num_targets] = rows[num_targets:].take(order, axis=0)
        offsets = [
            *sizes_to_offsets(np.bincount(class_ids, minlength=num_classes)).tolist(),
            2 * num_targets,
        ]
        spans = [
            (head, slice(*offsets[head : head + 2]))
            for head in np.flatnonzero(np.diff(offsets)).tolist()
        ]
        target_indices = np.arange(
            0, 2 * num_targets * num_classes, num_classes
        ) + np.concatenate([member_ids[order], class_ids])

        logits = np.empty((2 * num_targets, num_classes), states.dtype)
        heads = self.heads.transpose(0, 2, 1).copy()
        for head, span in spans:
            np.matmul(rows[span], heads[head], out=logits[span])
        # States lie in [-1, 1], so with small weights `exp` cannot overflow and the max subtraction can be skipped.
        if np.abs(heads).sum(axis=1).max() > MAX_SAFE_LOGIT:
            logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits.take(target_indices)
        exp_logits = np.exp(logits, out=logits)
        normalizer = exp_logits @ np.ones(num_classes, exp_logits.dtype)
        member_log_probs, class_log_probs = np.split(
            target_logits - np.log(normalizer), 2
        )
        if d_heads is None:
            return class_log_probs + member_log_probs[inverse_order], None

        # The logit gradients are `exp_logits / normalizer`. Dividing the narrower `rows` instead saves a pass.
        exp_logits.reshape(-1)[target_indices] -= normalizer
        rows /= normalizer[:, None]
        for head, span in spans:
            np.matmul(exp_logits[span].T, rows[span], out=d_heads[head])
            np.matmul(exp_logits[span], self.heads[head], out=rows[span])
        d_rows = rows[:, :-1] / normalizer[:, None]
        return class_log_probs + member_log_probs[inverse_order], d_rows[
            num_targets:
        ] + d_rows.take(inverse_order, axis=0)


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam (Kingma and Ba, 2015)."""

    def __init__(self, network: Network, window: int, batch_size: int):
        self.network = Network(*map(np.copy, network))
        self.window = window
        self.lanes = batch_size
        self._moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        self._updates = 0

    def learn(self, ids: np.ndarray, start_lr: float, end_lr: float) -> None:
        """Train for one pass over concatenated documents, split into sequences that carry state across windows."""
        batch_size = min(self.lanes, len(ids))
        # The last sequence is padded by wrapping around to the start of the stream.
        shape = batch_size, -(-len(ids) // batch_size)
        previous, targets = (
            np.resize(stream, shape).T.copy() for stream in (np.roll(ids, 1), ids)
        )
        state = self.network.blank_states(batch_size)
        starts = range(0, len(targets), self.window)
        for start, lr in zip(
            starts, np.linspace(start_lr, end_lr, len(starts)).tolist(), strict=True
        ):
            window = slice(start, start + self.window)
            gradients, state = self.network.gradients(
                previous[window], targets[window], state
            )
            self._update(gradients, lr)

    def _update(self, gradients: Network, lr: float) -> None:
        self._updates += 1
        lr *= (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        for weights, gradient, (first_moment, second_moment) in zip(
            self.network, gradients, self._moments, strict=True
        ):
            # The offset keeps unused weights' moments out of the slow subnormal range.
            gradient += 1e-12
            first_moment *= 0.9
            first_moment += gradient
            second_moment *= 0.99
            second_moment += np.square(gradient, out=gradient)
            # Gradients are summed over tokens, so this large epsilon damps the updates for rare words.
            step = np.sqrt(second_moment, out=gradient)
            step += 3
            np.divide(first_moment, step, out=step)
            step *= lr
            weights -= step
