"""Bidirectional GRU with attention pooling and exact gradients.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (EMNLP 2014). Arrays
have shape (time, direction, feature, window), so both directions are computed in one step.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the model weights.

    Rows of ``input``, ``recurrent`` and ``bias`` are ordered as update gate, reset gate and
    candidate state.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, hidden_size**-0.5, 2 * hidden_size),
        "readout": rng.normal(0, hidden_size**-0.5, 2 * hidden_size),
        "intercept": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Forward pass over a batch of windows. ``mask`` marks (time, window) positions with a word."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape=False
    ):
        self.weights = weights
        self.inputs = _stack_directions(inputs, inputs)
        self.tape = []
        seq_len, _, batch_size = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        self.states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            input_proj = weights["input"] @ self.inputs[step]
            input_proj += weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            hidden_term = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * hidden_term)
            if tape:
                self.tape.append((state, update, reset, hidden_term, candidate))
            state = candidate + update * (state - candidate)
            self.states[step, :hidden_size], self.states[-1 - step, hidden_size:] = (
                state
            )

        scores = np.where(mask, weights["attention"] @ self.states, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = weights["readout"] @ self.states
        self.pooled = (self.attention * self.votes).sum(axis=0)
        self.logits = self.pooled + weights["intercept"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient to the weights and inputs. Requires ``tape=True``."""
        weights = self.weights
        grad_votes = self.attention * grad_logits
        grad_scores = grad_votes * (self.votes - self.pooled)
        grad_states = weights["readout"][:, None] * grad_votes[:, None]
        grad_states += weights["attention"][:, None] * grad_scores[:, None]
        grad_states = _stack_directions(*np.split(grad_states, 2, axis=1))

        grad_state = 0
        grad_input_proj = []
        grad_recurrent = 0
        for step in reversed(range(len(self.tape))):
            state, update, reset, hidden_term, candidate = self.tape[step]
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (state - candidate) * update * (1 - update)
            grad_reset = grad_candidate * hidden_term * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_recurrent = grad_recurrent + grad_hidden_proj @ state.mT
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_inputs = weights["input"].mT @ grad_input_proj
        grad_weights = {
            "input": (grad_input_proj @ self.inputs.mT).sum(axis=0),
            "recurrent": grad_recurrent,
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("thw,tw->h", self.states, grad_scores),
            "readout": np.einsum("thw,tw->h", self.states, grad_votes),
            "intercept": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, (first_moment, second_moment) in self.moments.items():
            gradient = gradients[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
