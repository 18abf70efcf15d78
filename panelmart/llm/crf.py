"""Conditional random fields over short runs of tokens, in numpy."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np

#: Features are hashed into this many weights for each label.
FEATURE_SLOTS = 1 << 13
IMPOSSIBLE = -1e4


@dataclass
class Run:
    """Neighbouring tokens: their feature names, and their labels where these are known.

    What stands before and after a run is outside of any entity, so runs of one
    document are independent of each other unless skip links join them.
    """

    features: list[list[str]]
    labels: list[int] = field(default_factory=list)


def bio_transitions(labels: list[str]) -> np.ndarray:
    """0 where a label may follow another, else a prohibitive score.

    Labels are ``O``, ``B-x`` and ``I-x``; ``I-x`` only follows ``B-x`` or
    ``I-x``. The last row stands for the start of a run.
    """
    score = np.zeros((len(labels) + 1, len(labels)))
    for j, after in enumerate(labels):
        if after.startswith("I"):
            for i, before in enumerate([*labels, "start"]):
                if before[1:] != after[1:] or before == "start":
                    score[i, j] = IMPOSSIBLE
    return score


def slots(names: list[str]) -> list[int]:
    return [crc32(name.encode()) % FEATURE_SLOTS for name in names]


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class ChainCrf:
    """A linear-chain conditional random field with B/I/O labels."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((FEATURE_SLOTS, len(labels)))
        self.allowed = bio_transitions(labels)
        self.moves = np.zeros_like(self.allowed)

    def emissions(self, run: Run) -> np.ndarray:
        return np.array([self.weights[slots(names)].sum(axis=0) for names in run.features])

    def transitions(self) -> np.ndarray:
        return self.moves + self.allowed

    def fit(self, runs: list[Run], steps: int = 120, rate: float = 0.2, decay: float = 0.02) -> ChainCrf:
        """Maximise the penalised log-likelihood by Adam over all runs at once.

        Runs of equal length go through the forward-backward pass together.
        """
        by_length = defaultdict(list)
        for run in runs:
            by_length[len(run.labels)].append(run)
        groups = []
        for length, members in sorted(by_length.items()):
            ids = [[slots(names) for names in run.features] for run in members]
            width = max(len(x) for row in ids for x in row)
            # slot FEATURE_SLOTS pads shorter feature lists and always weighs nothing
            padded = np.full((len(members), length, width), FEATURE_SLOTS)
            for i, row in enumerate(ids):
                for t, x in enumerate(row):
                    padded[i, t, : len(x)] = x
            groups.append((padded, np.array([run.labels for run in members])))
        total, k = max(1, len(runs)), len(self.labels)
        params = np.zeros((FEATURE_SLOTS + 1 + k + 1, k))
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            grad = np.zeros_like(params)
            table, moves = params[: FEATURE_SLOTS + 1], params[FEATURE_SLOTS + 1 :] + self.allowed
            for ids, gold in groups:
                node, edge = self._expected(table[ids].sum(axis=2), moves)
                rows = np.arange(len(gold))
                for t in range(gold.shape[1]):
                    node[rows, t, gold[:, t]] -= 1
                    np.subtract.at(edge, (gold[:, t - 1] if t else np.full(len(gold), k), gold[:, t]), 1)
                np.add.at(grad, ids.reshape(-1), np.repeat(node.reshape(-1, k), ids.shape[2], axis=0))
                grad[FEATURE_SLOTS + 1 :] += edge
            grad = grad / total + decay / total * params
            grad[FEATURE_SLOTS] = 0
            mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
            params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.moves = params[:FEATURE_SLOTS], params[FEATURE_SLOTS + 1 :]
        return self

    def _expected(self, emit: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected label counts of each token, and of each move between labels, over equal-length runs."""
        n, length, k = emit.shape
        ahead, back = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = moves[k] + emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = _logsumexp(ahead[:, t - 1, :, None] + moves[None, :k], 1) + emit[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = _logsumexp(moves[None, :k] + (emit[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[:, -1], 1)
        node = np.exp(ahead + back - total[:, None, None])
        edge = np.zeros((k + 1, k))
        edge[k] = node[:, 0].sum(axis=0)
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] + moves[None, :k] + (emit[:, t] + back[:, t])[:, None, :]
            edge[:k] += np.exp(pair - total[:, None, None]).sum(axis=0)
        return node, edge

    def viterbi(self, run: Run) -> list[int]:
        """The most probable labels of a run."""
        emit, moves, k = self.emissions(run), self.transitions(), len(self.labels)
        best, came = moves[k] + emit[0], []
        for t in range(1, len(emit)):
            paths = best[:, None] + moves[:k]
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + emit[t]
        path = [int(best.argmax())]
        for back in reversed(came):
            path.append(int(back[path[-1]]))
        return path[::-1]


def loopy_marginals(
    emissions: list[np.ndarray],
    moves: np.ndarray,
    links: list[tuple[int, int]],
    agreement: np.ndarray,
    rounds: int = 10,
    damping: float = 0.3,
) -> np.ndarray:
    """Label probabilities of all tokens of a document whose runs are joined by skip links.

    ``emissions`` holds each run's token scores and ``moves`` the chain scores
    (last row: the start of a run). ``links`` joins positions, counted over all
    runs, that share the potential ``agreement``. Sum-product messages pass
    along chain edges and links together for a fixed number of rounds; without
    links and with as many rounds as a run is long, the result is exact.
    """
    scores = np.concatenate(emissions)
    k = scores.shape[1]
    edges, tables, at = [], [], 0
    for run in emissions:
        scores[at] = scores[at] + moves[k]
        for t in range(at + 1, at + len(run)):
            edges.append((t - 1, t))
            tables.append(moves[:k])
        at += len(run)
    edges += links
    tables += [agreement] * len(links)
    if edges:
        source, target = np.array(edges).T
        # each edge carries one message in either direction
        heads, tails = np.r_[source, target], np.r_[target, source]
        table = np.concatenate([np.array(tables), np.array(tables).transpose(0, 2, 1)])
        flipped = np.r_[np.arange(len(edges)) + len(edges), np.arange(len(edges))]
        sent = np.zeros((len(heads), k))
        for _ in range(rounds):
            belief = scores.copy()
            np.add.at(belief, tails, sent)
            fresh = _logsumexp((belief[heads] - sent[flipped])[:, :, None] + table, 1)
            fresh -= _logsumexp(fresh, 1)[:, None]
            sent = damping * sent + (1 - damping) * fresh
        np.add.at(scores, tails, sent)
    return np.exp(scores - _logsumexp(scores, 1)[:, None])
