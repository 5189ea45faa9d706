"""A rope: a balanced tree of short text chunks in which each node stores its subtree's character and token counts.

All leaves are at the same depth. An edit rebuilds only the ancestors of the replaced leaves and splits nodes that
have too many children, so its cost is linear in the size of the edit and logarithmic in the size of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_MOST_CHILDREN = 16


class Node(NamedTuple):
    """A tree node. ``below`` holds the text chunk of a leaf or the children of an internal node."""

    chars: int
    tokens: int
    below: str | Sequence[Node]


def build_tree(nodes: Sequence[Node]) -> Node:
    """Build a tree of minimal height over ``nodes`` of equal height. The root is always an internal node."""
    while len(nodes) != 1 or isinstance(nodes[0].below, str):
        nodes = _build_parents(nodes) or [Node(0, 0, [])]
    root = nodes[0]
    while len(root.below) == 1 and not isinstance(root.below[0].below, str):
        root = root.below[0]
    return root


def iter_leaves_from(
    node: Node, position: int, start: int = 0
) -> Iterator[tuple[int, str]]:
    """Yield the start offset and text of each leaf, beginning with the leaf that contains ``position``."""
    for child in node.below:
        if position < start + child.chars:
            yield from (
                [(start, child.below)]
                if isinstance(child.below, str)
                else iter_leaves_from(child, position, start)
            )
        start += child.chars


def splice(root: Node, start: int, end: int, leaves: Sequence[Node]) -> Node:
    """Return a tree in which ``leaves`` replace the leaves in the character range ``[start, end)``.

    The range must cover at least one leaf unless the tree is empty.
    """
    return build_tree(_splice_node(root, start, end, leaves) if root.chars else leaves)


def flatten(root: Node) -> tuple[str, list[int], list[int], list[int]]:
    """Serialize the tree to its text and the nodes' character, token and child counts in breadth-first order."""
    nodes, chunks = [root], []
    for node in nodes:
        if isinstance(node.below, str):
            chunks.append(node.below)
        else:
            nodes += node.below
    chars, tokens, contents = zip(*nodes)
    return (
        "".join(chunks),
        list(chars),
        list(tokens),
        list(map(len, contents[: len(nodes) - len(chunks)])),
    )


def unflatten(
    text: str, chars: Sequence[int], tokens: Sequence[int], child_counts: Sequence[int]
) -> Node:
    """Rebuild a tree from the output of :func:`flatten`. Leaves come last and have no entry in ``child_counts``."""
    nodes, end = [], len(text)
    for n_chars, n_tokens in zip(chars[: len(child_counts) - 1 : -1], reversed(tokens)):
        nodes.append(Node(n_chars, n_tokens, text[end - n_chars : end]))
        end -= n_chars
    offset = 0
    for n_chars, n_tokens, n_children in reversed(
        list(zip(chars, tokens, child_counts))
    ):
        nodes.append(Node(n_chars, n_tokens, nodes[offset : offset + n_children][::-1]))
        offset += n_children
    return nodes[-1]


def chunk_evenly(items: Sequence, max_size: int) -> Iterable[Sequence]:
    """Split ``items`` into as few nearly equal chunks as possible, each with at most ``max_size`` items."""
    n_chunks = -(-len(items) // max_size)
    return (
        items[len(items) * i // n_chunks : len(items) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    )


def _build_parents(nodes: Sequence[Node]) -> list[Node]:
    groups = chunk_evenly(nodes, _MOST_CHILDREN)
    return [
        Node(
            sum(node.chars for node in group), sum(node.tokens for node in group), group
        )
        for group in groups
    ]


def _splice_node(
    node: Node, start: int, end: int, leaves: Sequence[Node]
) -> Sequence[Node]:
    """Return the replacements for a node that overlaps the range. ``leaves`` are inserted at the start of the range."""
    if isinstance(node.below, str) or (start < 0 and node.chars <= end):
        return leaves if start == 0 else []
    children = []
    for child in node.below:
        children += (
            _splice_node(child, start, end, leaves)
            if start < child.chars and end > 0
            else [child]
        )
        start = start - child.chars
        end = end - child.chars
    return _build_parents(children)
