"""Jaccard similarity between sets that are delta-encoded against their family's leader.

A set's delta is its symmetric difference with its family's leader, and ``leader_diff`` is the symmetric
difference of two leaders. Two sets therefore differ by ``left_delta ^ leader_diff ^ right_delta``: once
the leaders have been compared, comparing their members only requires the few tokens in each delta.
"""

from collections.abc import Sequence
from typing import NamedTuple, TypeVar

import numpy as np

from heritally.llm.arrays import lengths_to_offsets

Number = TypeVar("Number")

_TOKENS_PER_PRODUCT = 2048


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity, stored as a fraction to avoid rounding errors at the boundary.

    Two sets match if the ``cost`` of their symmetric difference is at most the ``allowance`` for their total size.
    The methods accept scalars, arrays or Spark columns.
    """

    numerator: int
    denominator: int

    def cost(self, diff_size: Number) -> Number:
        """Scale the size of a symmetric difference for comparison with ``allowance``."""
        return diff_size * (self.denominator + self.numerator)

    def allowance(self, size: Number) -> Number:
        """Return the cost budget contributed by a set of the given size."""
        return size * (self.denominator - self.numerator)


class Members(NamedTuple):
    """Delta-encoded sets for ``docs`` from one family. Members with equal ``labels`` are known to be connected."""

    docs: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    deltas: Sequence[np.ndarray]

    @classmethod
    def unpack(cls, packed: bytes) -> "Members":
        """Deserialize the output of ``pack``."""
        values = np.frombuffer(packed, np.int64)
        docs, labels, sizes, lengths, tokens = np.split(
            values[1:], values[0] * np.arange(1, 5)
        )
        return cls(
            docs, labels, sizes, np.split(tokens, lengths_to_offsets(lengths)[1:-1])
        )

    def pack(self) -> bytes:
        """Serialize the members for storage in a Spark binary column."""
        columns = self.docs, self.labels, self.sizes, self.lengths()
        return np.concatenate(([len(self.docs)], *columns, *self.deltas)).tobytes()

    def lengths(self) -> np.ndarray:
        """Return the size of each delta."""
        return np.array([len(delta) for delta in self.deltas], np.int64)

    def where(self, mask: np.ndarray) -> "Members":
        """Filter the members by a boolean mask."""
        deltas = [self.deltas[i] for i in np.flatnonzero(mask)]
        return Members(self.docs[mask], self.labels[mask], self.sizes[mask], deltas)


def compute_similarity_matrix(
    left: Members, right: Members, leader_diff: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return the Jaccard similarity of each left member to each right member, or 0 if it is below ``threshold``.

    A token in only one delta adds 1 to the symmetric difference, or subtracts 1 if it is in ``leader_diff``.
    Tokens in both deltas cancel out; a matrix product counts them for all pairs at once.
    """
    sides = []
    for members in (left, right):
        tokens = np.concatenate(members.deltas)
        member_indices = np.repeat(np.arange(len(members.deltas)), members.lengths())
        sides.append(
            (
                tokens,
                member_indices,
                np.bincount(
                    member_indices,
                    1 - 2.0 * np.isin(tokens, leader_diff),
                    len(members.deltas),
                ),
            )
        )
    (left_tokens, _, left_change), (right_tokens, _, right_change) = sides
    diff_sizes = (
        len(leader_diff) + left_change[:, None] + right_change.astype(np.float64)
    )

    unique_tokens, token_counts = np.unique(left_tokens, return_counts=True)
    shared_tokens = (
        unique_tokens[token_counts > 1]
        if left is right
        else unique_tokens[np.isin(unique_tokens, right_tokens)]
    )
    for start in range(0, len(shared_tokens), _TOKENS_PER_PRODUCT):
        column_tokens = shared_tokens[start : start + _TOKENS_PER_PRODUCT]
        left_incidence, right_incidence = (
            _incidence_matrix(tokens, member_indices, len(change), column_tokens)
            for tokens, member_indices, change in sides
        )
        diff_sizes -= (
            left_incidence
            * np.where(
                np.isin(column_tokens, leader_diff), np.float32(-2), np.float32(2)
            )
        ) @ right_incidence.T
    if left is right:
        np.fill_diagonal(diff_sizes, 0)
    total_sizes = left.sizes[:, None] + right.sizes
    return (
        (threshold.cost(diff_sizes) <= threshold.allowance(total_sizes))
        * (total_sizes - diff_sizes)
        / (total_sizes + diff_sizes)
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = np.array([start] if unvisited[start] else [], np.int64)
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _incidence_matrix(
    tokens: np.ndarray, row_indices: np.ndarray, n_rows: int, column_tokens: np.ndarray
) -> np.ndarray:
    candidates = np.flatnonzero(
        (tokens >= column_tokens[0]) & (tokens <= column_tokens[-1])
    )
    column_indices = np.searchsorted(column_tokens, tokens[candidates])
    is_match = column_tokens[column_indices] == tokens[candidates]
    matrix = np.zeros((n_rows, len(column_tokens)), np.float32)
    matrix[row_indices[candidates[is_match]], column_indices[is_match]] = 1
    return matrix
