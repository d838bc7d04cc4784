"""A trie over sets with a global token order, for batched set similarity search."""

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from acervo.llm.arrays import find, sizes_to_offsets, sizes_to_row_indices


@dataclass(frozen=True)
class OrderedSets:
    """Flattened sets: set `i` has `counts[i]` ascending `tokens`, each for `weights` elements.

    `sizes` also includes elements unique to a set, which need no token.
    """

    tokens: np.ndarray
    weights: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


@dataclass
class _Node:
    """A trie node: the `sets` in its subtree and the `tokens` they share on its incoming edge."""

    sets: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)


class _ProbeIndex:
    """Looks up which probe sets contain a trie token, and their remaining weight after a token."""

    def __init__(self, sets: OrderedSets, trie_tokens: np.ndarray):
        self._vocabulary = np.intersect1d(sets.tokens, trie_tokens)
        vocab_ids = find(self._vocabulary, sets.tokens)
        probe_ids, vocab_ids, weights = (
            x[vocab_ids >= 0]
            for x in (sizes_to_row_indices(sets.counts), vocab_ids, sets.weights)
        )
        self._holds = np.zeros((len(self._vocabulary) + 1, len(sets.counts)), bool)
        self._holds[vocab_ids, probe_ids] = True
        self._keys = probe_ids * len(self._holds) + vocab_ids
        self._before = sizes_to_offsets(weights)

    def hold(self, probe_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self._holds.take(find(self._vocabulary, tokens), axis=0).take(
            probe_ids, axis=1
        )

    def beyond(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        start = probe_ids * len(self._holds) + np.searchsorted(
            self._vocabulary, token, "right"
        )
        stop = (probe_ids + 1) * len(self._holds)
        start_offset, stop_offset = self._before[
            np.searchsorted(self._keys, [start, stop])
        ]
        return stop_offset - start_offset


class PrefixTree:
    """A compressed trie: sets with a common prefix share a path, and unbranched runs are one edge."""

    def __init__(self, sets: OrderedSets):
        self._sets, self._roots = sets, []
        tokens = np.split(sets.tokens, sizes_to_offsets(sets.counts)[1:-1])
        offsets = sizes_to_offsets(sets.counts)
        cum_weights = sizes_to_offsets(sets.weights)
        order = sorted(range(len(tokens)), key=lambda member: tokens[member].tolist())
        stack = [(self._roots, order, 0)]
        while stack:
            siblings, members, depth = stack.pop()
            end = _common_prefix_length(tokens[members[0]], tokens[members[-1]])
            set_ids = np.array(members)
            offset = offsets[members[0]]
            max_remaining = (
                cum_weights[offsets[set_ids + 1]] - cum_weights[offsets[set_ids] + end]
            ).max()
            edge = slice(offset + depth, offset + end)
            siblings.append(
                node := _Node(
                    set_ids, sets.tokens[edge], sets.weights[edge], max_remaining
                )
            )
            if len(members) > 1:
                # Each set that ends here gets its own leaf, since their sizes may differ.
                branches = groupby(
                    members, lambda m: tokens[m][end : end + 1].tolist() or m
                )
                stack.extend(
                    (node.children, list(branch), end) for _, branch in branches
                )

    def similar(
        self, probes: OrderedSets, threshold: Fraction, lead_tokens: np.ndarray
    ) -> np.ndarray:
        """Return a mask of trie sets (rows) by probes (columns) with Jaccard similarity >= `threshold`.

        Only pairs whose first common token is in `lead_tokens` (sorted ascending) are considered.
        Overlap with an edge is computed once for all sets below it. A subtree is pruned as soon as
        adding the shorter of the two remaining lengths to the overlap cannot reach the threshold,
        and is accepted in full as soon as the current overlap suffices for its largest set.
        """
        probe_index = _ProbeIndex(probes, self._sets.tokens)
        is_similar = np.zeros((len(self._sets.sizes), len(probes.sizes)), bool)
        num, den = threshold.as_integer_ratio()
        probe_ids = np.arange(len(probes.sizes))
        stack = [(root, probe_ids, 0 * probe_ids) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.tokens):
                has_token = probe_index.hold(active, node.tokens)
                edge_overlap = node.weights @ has_token
                first_common = node.tokens[has_token.argmax(axis=0)]
                is_eligible = (
                    (overlap > 0)
                    | (edge_overlap == 0)
                    | (find(lead_tokens, first_common) >= 0)
                )
                active, overlap = (
                    active[is_eligible],
                    (overlap + edge_overlap)[is_eligible],
                )
            sizes = self._sets.sizes[node.sets]
            probe_sizes = probes.sizes[active]
            is_accepted = (num + den) * overlap >= num * (probe_sizes + sizes.max())
            is_similar[np.ix_(node.sets, active[is_accepted])] = True
            if node.children:
                remaining = (
                    probe_index.beyond(active, node.tokens[-1])
                    if len(node.tokens)
                    else probe_sizes
                )
                max_overlap = overlap + np.minimum(remaining, node.longest_rest)
                is_candidate = ~is_accepted & (
                    (num + den) * max_overlap >= num * (probe_sizes + sizes.min())
                )
                if is_candidate.any():
                    active, overlap = active[is_candidate], overlap[is_candidate]
                    stack.extend((child, active, overlap) for child in node.children)
        return is_similar


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    n = min(len(left), len(right))
    return int(np.argmax(np.append(left[:n] != right[:n], True)))
