"""A skip-chain conditional random field (Sutton and McCallum, 2004) over batches of documents.

Chain edges connect adjacent tokens, and skip edges connect consecutive mentions of the same word at
any distance. All edges of a type share one potential table. Skip edges introduce cycles, so
marginals are computed with loopy belief propagation.

Label 0 means no entity. If the linear chain alone assigns it to every mention of a word, the
mentions already agree and get no skip edges: repetition alone must not accumulate as evidence.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SWEEPS = 50
_CONVERGENCE_TOLERANCE = 1e-2
_MIN_FEATURE_COUNT = 8
# Minimum total probability across entity labels for a node to be tagged as an entity.
_CONFIDENCE_THRESHOLD = 0.8

# Each factor holds its edges (two rows of node indices) and their log potentials by label pair.
_Factors = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Graph:
    """CRF input: hashes by feature and node, the left node of each chain edge, and mention keys.

    Nodes with equal ``mentions`` are the same word in the same document.
    """

    features: np.ndarray
    before_next: np.ndarray
    mentions: np.ndarray

    def chain(self) -> np.ndarray:
        """Return the chain edges between adjacent nodes."""
        return np.array([self.before_next, self.before_next + 1])

    def skips(self, is_entity: np.ndarray) -> np.ndarray:
        """Return the skip edges between mentions of words tagged as an entity at least once.

        Each mention connects to the next mention and to the one at twice its rank, so evidence
        propagates to any number of mentions in a few sweeps.
        """
        nodes = np.flatnonzero(np.isin(self.mentions, self.mentions[is_entity]))
        nodes = nodes[np.argsort(self.mentions[nodes], kind="stable")]
        mention_keys = self.mentions[nodes]
        positions = np.arange(len(nodes))
        ranks = positions - np.searchsorted(mention_keys, mention_keys)
        near = positions[ranks > 0]
        far = positions[ranks > 2]
        sources = np.concatenate([near - 1, far - ranks[far] + ranks[far] // 2])
        return nodes[np.array([sources, np.concatenate([near, far])])]


@dataclass(frozen=True)
class SkipChain:
    """A CRF with unary log potentials by label and known feature, and pairwise ones by edge type."""

    features: pa.Array
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        scores = self._scores(self._numbered(graph))
        return _softmax(
            _BeliefPropagation(scores, self._factors(graph, scores)).beliefs
        )

    def labels(self, graph: Graph) -> np.ndarray:
        """Predict each node's most likely entity label, or 0 if below the confidence threshold."""
        return _decode_labels(self.marginals(graph))

    @classmethod
    def fit(cls, graph: Graph, labels: np.ndarray, n_labels: int) -> "SkipChain":
        """Maximise the penalised likelihood of ``labels``: fit the chain, then the skip edges."""
        hashes, counts = np.unique(graph.features, return_counts=True)
        features = pa.array(hashes[counts >= _MIN_FEATURE_COUNT])
        chain_params = np.zeros((n_labels, len(features) + n_labels), np.float32)
        skip_params = np.zeros((n_labels, n_labels), np.float32)
        model = cls(features, *np.hsplit(chain_params, [len(features)]), skip_params)
        indices = model._numbered(graph)
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]

        def compute_chain_gradient() -> np.ndarray:
            state = _BeliefPropagation(
                model._scores(indices), [(graph.chain(), model.chain)]
            )
            weight_gradients = [
                np.bincount(
                    indices.ravel(), np.tile(errors, len(indices)), len(features) + 1
                )[:-1]
                for errors in one_hot - _softmax(state.beliefs)
            ]
            return np.hstack([weight_gradients, state.pair_errors(0, one_hot)])

        _optimize_adam(chain_params, compute_chain_gradient, steps=80)
        scores = model._scores(indices)
        factors = model._factors(graph, scores)

        def compute_skip_gradient() -> np.ndarray:
            errors = _BeliefPropagation(scores, factors).pair_errors(1, one_hot)
            return (errors + errors.T) / 2

        _optimize_adam(skip_params, compute_skip_gradient, steps=20)
        return model

    def _numbered(self, graph: Graph) -> np.ndarray:
        """Map features to weight column indices. Unknown features map to one past the last."""
        indices = pc.index_in(graph.features.ravel(), self.features).fill_null(
            len(self.features)
        )
        return indices.to_numpy().reshape(graph.features.shape)

    def _scores(self, feature_indices: np.ndarray) -> np.ndarray:
        weights = np.pad(self.weights.T, ((0, 1), (0, 0))).copy(order="C")
        return sum(weights.take(row, axis=0) for row in feature_indices).T.copy()

    def _factors(self, graph: Graph, scores: np.ndarray) -> _Factors:
        chain_factor = graph.chain(), self.chain
        is_entity = (
            _decode_labels(_softmax(_BeliefPropagation(scores, [chain_factor]).beliefs))
            > 0
        )
        return [chain_factor, (graph.skips(is_entity), self.skip)]


class _BeliefPropagation:
    """Sum-product message passing in log odds relative to label 0. Only changed nodes resend."""

    def __init__(self, scores: np.ndarray, factors: _Factors) -> None:
        self.beliefs = scores.copy()
        self._factors = [
            (
                edges,
                np.exp(log_potential),
                np.zeros((2, len(scores), edges.shape[1]), np.float32),
            )
            for edges, log_potential in factors
        ]
        changed = np.ones(scores.shape[1], bool)
        for _ in range(_MAX_SWEEPS):
            senders, changed = changed, np.zeros_like(changed)
            for edges, potential, received in self._factors:
                changed[self._send(senders, edges, potential.T, received)] = True
                changed[self._send(senders, edges[::-1], potential, received[::-1])] = (
                    True
                )
            if not changed.any():
                break

    def _send(
        self,
        senders: np.ndarray,
        edges: np.ndarray,
        potential: np.ndarray,
        received: np.ndarray,
    ) -> np.ndarray:
        """Send messages from edge sources to targets and return the nodes whose beliefs changed."""
        active = np.flatnonzero(senders[edges[0]])
        sources, targets = edges[:, active]
        cavity_beliefs = self.beliefs.take(sources, axis=1) - received[0].take(
            active, axis=1
        )
        messages = np.log(potential @ _softmax(cavity_beliefs))
        messages -= messages[0]
        deltas = messages - received[1].take(active, axis=1)
        for label in range(1, len(messages)):
            received[1, label, active] = messages[label]
            np.add.at(self.beliefs[label], targets, deltas[label])
        return targets[np.abs(deltas).max(axis=0) > _CONVERGENCE_TOLERANCE]

    def pair_errors(self, factor_index: int, one_hot: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts of each label pair over a factor's edges."""
        edges, potential, received = self._factors[factor_index]
        left, right = map(_softmax, self.beliefs[:, edges].swapaxes(0, 1) - received)
        norm = (left * (potential @ right)).sum(axis=0)
        return one_hot[:, edges[0]] @ one_hot[:, edges[1]].T - potential * (
            (left / norm) @ right.T
        )


def _optimize_adam(
    params: np.ndarray,
    gradient_fn: Callable[[], np.ndarray],
    steps: int,
    l2_penalty: float = 0.2,
) -> None:
    """Maximise an L2-penalised log-likelihood with Adam, updating ``params`` in place."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        gradient = gradient_fn() - l2_penalty * params
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = (
            0.4 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.9**step) / (1 - 0.8**step)
        )
        params += learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


def _decode_labels(marginals: np.ndarray) -> np.ndarray:
    return np.where(
        marginals[0] <= 1 - _CONFIDENCE_THRESHOLD, marginals.argmax(axis=0), 0
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -40))
    return exp_scores / exp_scores.sum(axis=0)
