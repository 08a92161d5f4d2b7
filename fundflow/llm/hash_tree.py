"""In-memory representation of one block of a persistent Merkle tree, used within a task.

Nodes are immutable. Updates use path copying: a new version copies the ancestors of the changed leaf and shares
all other nodes with the previous version (Driscoll, Sarnak, Sleator and Tarjan 1989).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

DIGEST_CHARS = 64
# Position of a node's sibling.
LEFT, RIGHT, NONE = "L", "R", "-"


class Node(NamedTuple):
    """A tree node with a hex digest. ``children`` is empty for leaves and for nodes whose subtree is in another block."""

    digest: str
    children: tuple[Node, ...] = ()


class Proof(NamedTuple):
    """A bottom-up Merkle proof: one character per level for the sibling's side, and the concatenated sibling digests."""

    sides: str = ""
    siblings: str = ""


def parent(*children: Node) -> Node:
    """Create the parent node of one or two ``children``."""
    return Node(
        sha256("".join([child.digest for child in children]).encode()).hexdigest(),
        children,
    )


def build_tree(digests: Sequence[str], height: int) -> Node:
    """Build ``height`` levels above ``digests`` and return the root. An unpaired last node is hashed by itself."""
    level = list(map(Node, digests))
    for _ in range(height):
        level = [parent(*level[i : i + 2]) for i in range(0, len(level), 2)]
    [root] = level
    return root


def build_root_from_proof(node: Node, proof: Proof) -> Node:
    """Compute the root from ``node`` and its ``proof``."""
    siblings = (
        Node(proof.siblings[i : i + DIGEST_CHARS])
        for i in range(0, len(proof.siblings), DIGEST_CHARS)
    )
    for side in proof.sides:
        if side == NONE:
            node = parent(node)
        else:
            node = (
                parent(next(siblings), node)
                if side == LEFT
                else parent(node, next(siblings))
            )
    return node


def get_leaf_proofs(subroot: Node, subroot_proof: Proof) -> list[Proof]:
    """Return the proof of every leaf under ``subroot``, from left to right, by extending ``subroot_proof``."""
    level = [(subroot, subroot_proof)]
    while level[0][0].children:
        level = [
            entry for node, proof in level for entry in _iter_child_proofs(node, proof)
        ]
    return [proof for _, proof in level]


def replace_leaf(root: Node, sides: str, digest: str) -> list[Node]:
    """Create a version with the leaf identified by ``sides`` set to ``digest``. Return the new nodes, root last."""
    ancestors = []
    for side in reversed(sides):
        ancestors.append(root)
        root = root.children[side == LEFT]
    new_nodes = [Node(digest)]
    for side, ancestor in zip(sides, reversed(ancestors)):
        children = list(ancestor.children)
        children[side == LEFT] = new_nodes[-1]
        new_nodes.append(parent(*children))
    return new_nodes


def _iter_child_proofs(node: Node, proof: Proof) -> Iterator[tuple[Node, Proof]]:
    if len(node.children) == 1:
        yield node.children[0], Proof(NONE + proof.sides, proof.siblings)
    else:
        left, right = node.children
        yield left, Proof(RIGHT + proof.sides, right.digest + proof.siblings)
        yield right, Proof(LEFT + proof.sides, left.digest + proof.siblings)
