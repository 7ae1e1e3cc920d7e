"""Prefix tree of sorted sets for similarity search, matching many probe sets per traversal."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from rollbook.llm.arrays import changes, lengths_to_offsets

# Probes are batched so that the (probe, token) membership matrix has at most this many cells.
MAX_CELLS = 1 << 24


@dataclass(eq=False)
class _Node:
    """Path-compressed tree node. `edge` holds the tokens between the parent and this node."""

    edge: np.ndarray
    longest_rest: int
    least_size: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def split(self, length: int) -> None:
        """Split the edge after `length` tokens, moving the suffix and subtree into a new child."""
        suffix = self.edge[length:]
        child = _Node(
            suffix, self.longest_rest, self.least_size, self.children, self.ending
        )
        self.edge, self.longest_rest = self.edge[:length], self.longest_rest + len(
            suffix
        )
        self.children, self.ending = {int(suffix[0]): child}, []


class PrefixTree:
    """Prefix tree that stores each set listed in `set_ids` as a path from the root.

    `tokens[i]` holds the tokens of set i in ascending order and must be non-empty. It may omit
    tokens unique to that set, so the true set sizes are passed separately in `sizes`.
    """

    def __init__(
        self, tokens: Sequence[np.ndarray], sizes: np.ndarray, set_ids: np.ndarray
    ):
        self.tokens, self.sizes = tokens, sizes
        sorted_tokens = np.sort(
            np.concatenate([np.empty(0, np.int64), *(tokens[n] for n in set_ids)])
        )
        self.vocabulary = sorted_tokens[changes(sorted_tokens)]
        self.branches: dict[int, _Node] = {}
        for set_id in set_ids.tolist():
            self._insert(set_id, np.searchsorted(self.vocabulary, tokens[set_id]))

    def search(
        self,
        probes: np.ndarray,
        threshold: Fraction,
        cluster_ids: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set id, matching probes, overlaps) for sets that meet the Jaccard threshold.

        If `cluster_ids` is given, matches between a probe and a set in the same cluster may be
        skipped. The caller may update it between results.
        """
        if not self.branches:
            return
        batch_size = max(1, MAX_CELLS // len(self.vocabulary))
        for start in range(0, len(probes), batch_size):
            yield from self._traverse(
                probes[start : start + batch_size], threshold, cluster_ids
            )

    def _insert(self, number: int, path: np.ndarray) -> None:
        size = int(self.sizes[number])
        children = self.branches
        while len(path):
            node = children.setdefault(int(path[0]), _Node(path, 0, size))
            length = min(len(path), len(node.edge))
            mismatches = np.flatnonzero(path[:length] != node.edge[:length])
            prefix_length = int(mismatches[0]) if len(mismatches) else length
            if prefix_length < len(node.edge):
                node.split(prefix_length)
            path = path[prefix_length:]
            children = node.children
            node.longest_rest = max(node.longest_rest, len(path))
            node.least_size = min(node.least_size, size)
        node.ending.append(number)

    def _traverse(
        self, probes: np.ndarray, threshold: Fraction, cluster_ids: np.ndarray | None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Search the tree depth-first for one batch of probes.

        Each edge's overlap is computed once for all sets below it. A probe is pruned from a subtree
        as soon as either has too few tokens remaining to reach the required overlap.
        """
        vocab_size = len(self.vocabulary)
        probe_sizes = self.sizes[probes]
        probe_idx, vocab_idx = self._known_tokens(probes)
        has_token = np.zeros((len(probes), vocab_size), bool)
        has_token[probe_idx, vocab_idx] = True
        flat_idx = probe_idx * vocab_size + vocab_idx
        end_offsets = lengths_to_offsets(np.bincount(probe_idx, minlength=len(probes)))[
            1:
        ]

        def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (total_size - overlap) * threshold.numerator
            )

        all_probe_idx = np.arange(len(probes))
        stack = [
            (node, all_probe_idx, np.zeros_like(all_probe_idx))
            for node in self.branches.values()
        ]
        while stack:
            node, active, overlap = stack.pop()
            remaining_in_probe = end_offsets[active] - np.searchsorted(
                flat_idx, active * vocab_size + node.edge[0]
            )
            max_overlap = overlap + np.minimum(
                remaining_in_probe, len(node.edge) + node.longest_rest
            )
            is_candidate = meets_threshold(
                max_overlap, probe_sizes[active] + node.least_size
            )
            if cluster_ids is not None and not node.children and len(node.ending) == 1:
                is_candidate &= (
                    cluster_ids[probes[active]] != cluster_ids[node.ending[0]]
                )
            active = active[is_candidate]
            if not len(active):
                continue
            overlap = overlap[is_candidate] + has_token[active[:, None], node.edge].sum(
                axis=1
            )
            for set_id in node.ending:
                is_match = meets_threshold(
                    overlap, probe_sizes[active] + self.sizes[set_id]
                )
                if is_match.any():
                    yield set_id, probes[active[is_match]], overlap[is_match]
            stack.extend((child, active, overlap) for child in node.children.values())

    def _known_tokens(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe indices, vocabulary indices) for the probe tokens present in the tree."""
        probe_sets = [self.tokens[set_id] for set_id in probes]
        tokens = np.concatenate(probe_sets)
        vocab_idx = np.searchsorted(self.vocabulary, tokens)
        in_vocab = self.vocabulary.take(vocab_idx, mode="clip") == tokens
        return (
            np.repeat(np.arange(len(probe_sets)), list(map(len, probe_sets)))[in_vocab],
            vocab_idx[in_vocab],
        )
