"""A BiLSTM-CRF (Huang, Xu and Yu, 2015): forward pass, backpropagation and decoding.

Arrays have shape (step, feature, sequence), so each step is one matrix multiplication over all sequences.
Both directions run together, stacked on a leading axis. Gates use softsign, which costs a tenth as much as tanh.
"""

import numpy as np

from deskpulse.llm.arrays import find_true_runs

Weights = dict[str, np.ndarray]

OUTSIDE_TAG = 0


def init_weights(
    embedding: np.ndarray, n_hidden: int, n_tags: int, random: np.random.Generator
) -> Weights:
    """Randomly initialize the weights for a given embedding matrix, which has one column per symbol."""
    n_inputs = n_hidden + len(embedding) + 1
    gates = random.standard_normal((2, 4 * n_hidden, n_inputs)) / np.sqrt(n_inputs)
    # Use a positive bias so the forget gates start open.
    gates[:, n_hidden : 2 * n_hidden, -1] = 2
    weights = {
        "embedding": embedding,
        "gates": gates,
        "output": random.standard_normal((2, n_tags, n_hidden)),
        "bias": np.zeros((n_tags, 1)),
        "transitions": 2 * np.eye(n_tags) - 1,
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def tag_scores(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute emission scores per step, tag and sequence. If given, ``cache`` collects activations for backprop."""
    n_steps, n_sequences = symbols.shape
    _, n_tags, n_hidden = weights["output"].shape
    inputs = np.zeros((2, weights["gates"].shape[2], n_sequences), np.float32)
    inputs[:, -1] = 1
    cell = np.zeros((2, n_hidden, n_sequences), np.float32)
    scores = np.tile(weights["bias"], (n_steps, 1, n_sequences))
    for step in range(n_steps):
        inputs[0, n_hidden:-1] = weights["embedding"].take(symbols[step], axis=1)
        inputs[1, n_hidden:-1] = weights["embedding"].take(symbols[~step], axis=1)
        activations = _softsign(weights["gates"] @ inputs)
        gates = activations[:, : 3 * n_hidden] + 1
        gates *= 0.5
        prev_cell = cell
        cell = gates[:, n_hidden : 2 * n_hidden] * prev_cell
        cell += gates[:, :n_hidden] * activations[:, 3 * n_hidden :]
        cell_activation = _softsign(cell)
        hidden = gates[:, 2 * n_hidden :] * cell_activation
        forward_scores, backward_scores = weights["output"] @ hidden
        scores[step] += forward_scores
        scores[~step] += backward_scores
        if cache is not None:
            cache.append(
                (inputs.copy(), activations, gates, prev_cell, cell_activation, hidden)
            )
        inputs[:, :n_hidden] = hidden
    return scores


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of the tags and its gradients with respect to all weights."""
    cache, n_hidden = [], weights["output"].shape[2]
    loss, d_scores, d_transitions = _crf_gradients(
        tag_scores(weights, symbols, cache), weights["transitions"], tags
    )
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    d_embedded = np.zeros(
        (len(symbols), len(weights["embedding"]), symbols.shape[1]), np.float32
    )
    d_hidden = d_cell = 0
    for step, (
        inputs,
        activations,
        gates,
        prev_cell,
        cell_activation,
        hidden,
    ) in reversed(list(enumerate(cache))):
        d_step_scores = d_scores[[step, ~step]]
        gradients["output"] += d_step_scores @ hidden.mT
        d_hidden = d_hidden + weights["output"].mT @ d_step_scores
        d_cell = d_cell + d_hidden * gates[:, 2 * n_hidden :] * _softsign_derivative(
            cell_activation
        )
        d_gates = [
            d_cell * activations[:, 3 * n_hidden :],
            d_cell * prev_cell,
            d_hidden * cell_activation,
        ]
        d_preact = np.concatenate(
            [*d_gates, 2 * d_cell * gates[:, :n_hidden]], axis=1
        ) * (0.5 * _softsign_derivative(activations))
        gradients["gates"] += d_preact @ inputs.mT
        d_inputs = weights["gates"].mT @ d_preact
        d_embedded[step] += d_inputs[0, n_hidden:-1]
        d_embedded[~step] += d_inputs[1, n_hidden:-1]
        d_hidden = d_inputs[:, :n_hidden]
        d_cell = d_cell * gates[:, n_hidden : 2 * n_hidden]
    for feature, d_feature in enumerate(gradients["embedding"]):
        d_feature += np.bincount(
            symbols.ravel(), d_embedded[:, feature].ravel(), len(d_feature)
        )
    return loss, gradients | {
        "bias": d_scores.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_text: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag path for one long sequence, given one row of scores per tag.

    Non-text positions get the outside tag. So does any position where the outside tag's margin is too large for
    transition scores to overcome. These positions split the sequence into independent segments, and Viterbi runs
    as one batch over all segments in which another tag could win.
    """
    outside_margin = scores[OUTSIDE_TAG] - scores[1:].max(axis=0)
    starts, ends = find_true_runs(is_text & (outside_margin <= 2 * np.ptp(transitions)))
    candidates = np.flatnonzero(
        is_text
        & (
            outside_margin
            <= 2 * (transitions.max() - transitions[OUTSIDE_TAG, OUTSIDE_TAG])
        )
    )
    candidate_segments = np.unique(np.searchsorted(ends, candidates, side="right"))
    starts = starts[candidate_segments]
    ends = ends[candidate_segments]
    longest_first = np.argsort(starts - ends)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    path_scores = np.full((len(transitions), len(starts)), -np.inf)
    path_scores[OUTSIDE_TAG] = 0
    backpointers = []
    for step, n in enumerate(n_active):
        next_scores = path_scores[:, None, :n] + transitions[:, :, None]
        backpointers.append(next_scores.argmax(axis=0).astype(np.uint8))
        path_scores[:, :n] = next_scores.max(axis=0) + scores[:, starts[:n] + step]

    tags = np.zeros(scores.shape[1], np.uint8)
    current_tags = (path_scores + transitions[:, :1]).argmax(axis=0)
    for step, n in reversed(list(enumerate(n_active))):
        tags[starts[:n] + step] = current_tags[:n]
        current_tags[:n] = backpointers[step][current_tags[:n], np.arange(n)]
    return tags


def _softsign(values: np.ndarray) -> np.ndarray:
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=divisor)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activation))


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using the scaled forward-backward algorithm."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scale = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        unscaled = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scale[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scale[step]
    exp_scores /= scale
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float32
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_counts - observed_counts,
    )
