"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance.

Each node partitions its own fingerprints (``residents``) into those at most ``threshold`` bits from
a vantage point and the rest. By the triangle inequality, if two fingerprints are within ``radius``
of each other, their distances to the vantage point differ by at most ``radius``. Only fingerprints
near the boundary can therefore match across it, so only those are replicated to the other side as
probes (``visitors``). Residents are replicated only from the inner branch to the outer one, so each
pair is found exactly once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from homefeed.llm.arrays import splitmix64

# Maps node id to (vantage point, threshold). The root is 1, and node n has children 2n and 2n + 1.
VantageTree = dict[int, tuple[int, int]]

# Use brute-force comparison once a branch needs at most this many distance computations.
_MAX_LEAF_COMPARISONS = 2**15


class Branch(NamedTuple):
    """The distinct fingerprints assigned to a node (``residents``) and its probes (``visitors``)."""

    residents: np.ndarray
    visitors: np.ndarray = np.empty(0, np.uint64)

    def split(
        self,
        vantage_point: int,
        threshold: int,
        radius: int,
        pair_residents: bool = True,
    ) -> tuple["Branch", "Branch"]:
        """Partition this branch into its inner and outer children."""
        resident_dist, probe_dist = (
            np.bitwise_count(fingerprints ^ vantage_point) for fingerprints in self
        )
        is_inner = resident_dist <= threshold
        outer_probes = self.visitors[probe_dist + radius > threshold]
        if pair_residents:
            outer_probes = np.append(
                outer_probes,
                self.residents[is_inner & (resident_dist + radius > threshold)],
            )
        inner_probes = self.visitors[probe_dist <= threshold + radius]
        return Branch(self.residents[is_inner], inner_probes), Branch(
            self.residents[~is_inner], outer_probes
        )


def _choose_split(fingerprints: np.ndarray) -> tuple[int, int]:
    """Choose a vantage point and the threshold that gives the most balanced split.

    Requires at least two distinct fingerprints.
    """
    vantage_point = int(
        fingerprints[np.argmin(splitmix64(fingerprints + len(fingerprints)))]
    )
    cumulative_counts = np.cumsum(
        np.bincount(np.bitwise_count(fingerprints ^ vantage_point))
    )[:-1]
    return vantage_point, int(
        np.argmin(np.abs(2 * cumulative_counts - len(fingerprints)))
    )


def build_tree(sample: np.ndarray, leaf_size: int) -> VantageTree:
    """Build a tree from a sample of distinct fingerprints, with at most ``leaf_size`` per leaf."""
    tree, stack = {}, [(1, sample)]
    while stack:
        node, fingerprints = stack.pop()
        if len(fingerprints) > leaf_size:
            tree[node] = _choose_split(fingerprints)
            inner, outer = Branch(fingerprints).split(*tree[node], radius=0)
            stack += [(2 * node, inner.residents), (2 * node + 1, outer.residents)]
    return tree


def route_to_leaves(
    tree: VantageTree, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[int, Branch]]:
    """Yield ``(leaf id, branch)`` for the leaves the fingerprints are assigned to or must probe."""
    stack = [(1, Branch(fingerprints))]
    while stack:
        node, branch = stack.pop()
        if node not in tree:
            yield node, branch
        elif any(map(len, branch)):
            stack += enumerate(branch.split(*tree[node], radius), start=2 * node)


def find_close_pairs(
    root: Branch, radius: int, pair_residents: bool
) -> Iterator[np.ndarray]:
    """Yield arrays of ``(resident, probe)`` pairs within ``radius`` of each other.

    If ``pair_residents`` is true, pairs of two residents are included as well.
    """
    stack = [root]
    while stack:
        branch = residents, probes = stack.pop()
        candidates = np.append(residents, probes) if pair_residents else probes
        if (
            len(residents) > 1
            and len(residents) * len(candidates) > _MAX_LEAF_COMPARISONS
        ):
            stack += branch.split(*_choose_split(residents), radius, pair_residents)
            continue
        matches = np.flatnonzero(
            np.bitwise_count(residents[:, None] ^ candidates) <= radius
        )
        left_idx, right_idx = np.divmod(matches, len(candidates))
        if pair_residents:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        if len(left_idx):
            yield np.stack([residents[left_idx], candidates[right_idx]], axis=1)
