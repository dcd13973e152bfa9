"""A prefix tree that clusters sets by Jaccard similarity, using a global token order.

Two sets are similar if `100 * intersection >= percent * union`, or equivalently if
`(100 + percent) * intersection >= percent * (sum of their sizes)`. A set is represented by its
`size` and the `tokens` it might share with another set, in ascending order.
"""

import copy
import math

import numpy as np

_SENTINEL_TOKEN = np.iinfo(np.int64).max


class _Node:
    """A trie node for the sets that share a prefix of `depth` tokens ending in `edge`."""

    def __init__(self, edge: np.ndarray, depth: int, witness: int | None):
        self.edge, self.depth = edge, depth
        self.children: dict[int, _Node] = {}
        self.ending: list[tuple[int, int]] = []
        # A label in the same class as every set in this subtree, if one is known.
        self.witness = witness
        self.least_size = math.inf
        # Minimum of `percent * size - (100 + percent) * len(tokens)` over this subtree.
        self.least_need = math.inf


class SetTrie:
    """Stores labelled sets and merges the equivalence classes of similar sets with union-find."""

    def __init__(self, percent: int, labels: int):
        self._percent = percent
        self._top: dict[int, _Node] = {}
        self._parents = list(range(labels))

    def class_of(self, label: int) -> int:
        """Return the smallest label in the same class as `label`."""
        parents = self._parents
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    def add(self, label: int, size: int, tokens: np.ndarray) -> None:
        """Insert a set, which must have at least one token."""
        children, depth = self._top, 0
        required_surplus = self._percent * size - (100 + self._percent) * len(tokens)
        while depth < len(tokens):
            first_token = int(tokens[depth])
            if first_token in children:
                node = children[first_token] = _split_at_common_prefix(
                    children[first_token], tokens[depth:]
                )
            else:
                node = children[first_token] = _Node(tokens[depth:], len(tokens), label)
            node.least_size = min(node.least_size, size)
            node.least_need = min(node.least_need, required_surplus)
            if not self._is_in_class(node, label):
                node.witness = None
            children, depth = node.children, node.depth
        node.ending.append((label, size))

    def link(self, label: int, size: int, tokens: np.ndarray) -> None:
        """Merge the class of `label` with those of all stored sets that are similar to this one.

        The overlap with a common prefix is computed once for its whole subtree. A subtree is pruned
        if too few tokens remain on either side, or if it is already in the same class.
        """
        percent = self._percent
        overlap_weight = 100 + self._percent
        padded_tokens = np.append(tokens, _SENTINEL_TOKEN)
        stack = [(node, 0) for node in self._top.values()]
        while stack:
            node, overlap = stack.pop()
            if self._is_in_class(node, label):
                continue
            positions = padded_tokens.searchsorted(node.edge)
            overlap += np.count_nonzero(padded_tokens[positions] == node.edge)
            surplus = overlap_weight * overlap - percent * size
            if (
                surplus + overlap_weight * (len(tokens) - int(positions[-1]))
                < percent * node.least_size
            ):
                continue
            if surplus - overlap_weight * node.depth < node.least_need:
                continue
            for other_label, other_size in node.ending:
                if surplus >= percent * other_size:
                    min_root, max_root = sorted(
                        (self.class_of(label), self.class_of(other_label))
                    )
                    self._parents[max_root] = min_root
            stack += [(child, overlap) for child in node.children.values()]

    def _is_in_class(self, node: _Node, label: int) -> bool:
        return node.witness is not None and self.class_of(
            node.witness
        ) == self.class_of(label)


def _split_at_common_prefix(node: _Node, tokens: np.ndarray) -> _Node:
    """Split the edge where it diverges from `tokens`. Return the new parent, or `node` if unsplit."""
    min_length = min(len(node.edge), len(tokens))
    mismatches = np.flatnonzero(node.edge[:min_length] != tokens[:min_length])
    prefix_length = int(mismatches[0]) if len(mismatches) else min_length
    if prefix_length == len(node.edge):
        return node
    parent = copy.copy(node)
    parent.edge, node.edge = node.edge[:prefix_length], node.edge[prefix_length:]
    parent.depth -= len(node.edge)
    parent.children, parent.ending = {int(node.edge[0]): node}, []
    return parent
