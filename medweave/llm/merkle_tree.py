"""The part of a forest of binary hash trees that lies above some leaves, for use inside tasks.

Digests are lower-case hex SHA-256, and a parent is the digest of its children's digests joined as text. The last
node of a level may be an only child. The roots of all trees are the leaves of one more tree, ``TOP``.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping

TOP_TREE_ID = -1

NodePosition = tuple[int, int, int]
"""A node's tree, its level counted from the leaves, and its index in that level."""


def height(size: int) -> int:
    """The level of the root of a tree with this many leaves."""
    return (size - 1).bit_length()


def _iter_path_nodes(
    leaves: Iterable[NodePosition], sizes: Mapping[int, int]
) -> Iterator[tuple[int, int, set[int]]]:
    """``(tree, level, indexes)`` of the nodes on the paths from these leaves to the top, lower ones first."""
    by_tree: dict[int, set[int]] = {}
    for tree, _, index in leaves:
        by_tree.setdefault(tree, set()).add(index)
    for tree, indexes in [*by_tree.items(), (TOP_TREE_ID, set(by_tree))]:
        for level in range(height(sizes[tree]) + 1):
            yield tree, level, indexes
            indexes = {index >> 1 for index in indexes}


def parent_digest(
    nodes: Mapping[NodePosition, str], tree: int, level: int, index: int
) -> str:
    """The digest of the node at this place, from those of its children among ``nodes``."""
    children = nodes[tree, level - 1, 2 * index] + nodes.get(
        (tree, level - 1, 2 * index + 1), ""
    )
    return hashlib.sha256(children.encode()).hexdigest()


def find_proof_positions(
    leaves: Iterable[NodePosition], sizes: Mapping[int, int]
) -> Iterator[NodePosition]:
    """The fewest nodes that complete the proofs of all these leaves: the siblings that are on no leaf's path.

    This is octopus authentication (Aumasson and Endignoux, 2018). Consecutive leaves lack two nodes a level at most.
    """
    for tree, level, indexes in _iter_path_nodes(leaves, sizes):
        last = (sizes[tree] - 1) >> level
        yield from (
            (tree, level, index ^ 1)
            for index in indexes
            if index ^ 1 not in indexes and index ^ 1 <= last
        )


class Multiproof:
    """Some leaves and their ``missing_places``, from which every node on their paths is derived once."""

    def __init__(
        self,
        leaves: Mapping[NodePosition, str],
        fetched: Mapping[NodePosition, str],
        sizes: Mapping[int, int],
    ):
        self._nodes = {**fetched, **leaves}
        self._sizes = sizes
        for tree, level, indexes in _iter_path_nodes(leaves, sizes):
            for index in indexes:
                if level:
                    self._nodes[tree, level, index] = parent_digest(
                        self._nodes, tree, level, index
                    )
                elif tree == TOP_TREE_ID:
                    self._nodes[TOP_TREE_ID, 0, index] = self.root(index)

    def root(self, tree: int = TOP_TREE_ID) -> str:
        """The root of one of the leaves' trees, or of the whole forest."""
        return self._nodes[tree, height(self._sizes[tree]), 0]

    def proof(self, tree: int, index: int) -> list[tuple[str, str]]:
        """For each level up to the top, the digests ``before`` and ``after`` a leaf's ancestor, or empty texts."""
        steps = []
        for tree, index in (tree, index), (TOP_TREE_ID, tree):
            for level in range(height(self._sizes[tree])):
                sibling = self._nodes.get((tree, level, index >> level ^ 1), "")
                steps.append((sibling, "") if index >> level & 1 else ("", sibling))
        return steps
