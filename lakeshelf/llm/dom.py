"""A small tolerant HTML reader: pages as trees of block elements, and the alignment of two trees."""

from __future__ import annotations

import html
import re
from math import isqrt

import numpy as np

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?>[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = frozenset("script style textarea title noscript template iframe svg math".split())
_DRAWN = frozenset(("svg", "math"))  # only these may close themselves
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var ruby rt rp".split())
# An element of the first kind ends where another of the second begins.
_ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements nested deeper than this become neighbours, as in browsers.
_DEEPEST = 200


class Node:
    """A block element: its label (tag and names), its children, among them its texts in page order."""

    __slots__ = ("children", "label", "names", "shape", "tag", "text")

    def __init__(self, tag: str, names: str = "", text: str = "") -> None:
        self.tag, self.names, self.text = tag, names, text
        self.label = f"{tag}.{names}" if names else tag
        self.children: list[Node] = []
        self.shape = hash(self.label)  # equal for trees of equal labels, whatever their texts


def parse(page: str) -> Node:
    """The tree of a page. Texts are nodes tagged ``#``; inline markup is dropped, and references are decoded."""
    root = Node("page")
    stack, parts, at = [root], [], 0
    added: list[tuple[Node, Node]] = []

    def add(parent: Node, node: Node) -> None:
        parent.children.append(node)
        added.append((parent, node))

    def end_text() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                add(stack[-1], Node("#", text=text))

    while match := _TAG.search(page, at):
        if match.start() > at:
            parts.append(page[at:match.start()])
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in _DRAWN and match[3].endswith("/"):
            continue
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag in _INLINE:
            continue
        elif closing:
            end_text()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        else:
            end_text()
            if stack[-1].tag == "p" or tag in _ENDS_BEFORE.get(stack[-1].tag, ()):
                stack.pop()
            if tag not in _VOID:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[3])).lower() if "=" in match[3] else ""
                node = Node(tag, names)
                add(stack[min(len(stack), _DEEPEST) - 1], node)
                stack.append(node)
    parts.append(page[at:])
    end_text()
    for parent, node in reversed(added):
        parent.shape = hash((parent.shape, node.shape))
    return root


def align(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes that the best simple tree matching of two trees puts together, parents first."""
    pairs, scores = [], {}
    waiting = [(a, b)] if a.label == b.label else []
    while waiting:
        pair = waiting.pop()
        pairs.append(pair)
        waiting.extend(_siblings(pair[0].children, pair[1].children, scores))
    return pairs


def _score(a: Node, b: Node, scores: dict[tuple[int, int], int]) -> int:
    """How many nodes of two trees can be matched. It depends on their shapes only, of which a page has few."""
    if a.label != b.label:
        return 0
    found = scores.get((a.shape, b.shape))
    if found is None:
        found = scores[a.shape, b.shape] = 1 + sum(_score(m, n, scores) for m, n in _siblings(a.children, b.children, scores))
    return found


def _siblings(x: list[Node], y: list[Node], scores: dict[tuple[int, int], int]) -> list[tuple[Node, Node]]:
    """The pairs, in order, that match the most nodes of two rows of siblings and what is below them."""
    if not x or not y:
        return []
    if len(x) == len(y) and all(m.shape == n.shape for m, n in zip(x, y, strict=True)):
        return list(zip(x, y, strict=True))
    kinds = {node.shape: node for node in y}
    number = {shape: i for i, shape in enumerate(kinds)}
    kind = np.array([number[node.shape] for node in y])
    alike: dict[str, list[Node]] = {}
    for node in kinds.values():
        alike.setdefault(node.label, []).append(node)
    last, gain = None, np.zeros(len(y), np.int32)

    def add(row: np.ndarray, node: Node) -> np.ndarray:
        """The most nodes matched with each beginning of ``y`` once ``node`` follows the siblings that ``row`` is for."""
        nonlocal last, gain
        if node.shape != last:
            worth = np.zeros(len(kinds), np.int32)
            for other in alike.get(node.label, ()):
                worth[number[other.shape]] = _score(node, other, scores)
            last, gain = node.shape, worth[kind]
        best = np.zeros_like(row)
        np.maximum.accumulate(np.maximum(row[1:], np.where(gain > 0, row[:-1] + gain, 0)), out=best[1:])
        return best

    # Only the first row of each block is kept, and the way back builds the blocks again, so long pages need little memory.
    size = max(isqrt(len(x)), 64)
    block = [np.zeros(len(y) + 1, np.int32)]
    first = [block[0]]
    for i, node in enumerate(x):
        if i and i % size == 0:
            block = block[-1:]
            first.append(block[0])
        block.append(add(block[-1], node))
    i, j, found = len(x), len(y), []
    built = (i - 1) // size * size
    while i and j:
        start = (i - 1) // size * size
        if start != built:
            built, block = start, [first[start // size]]
            for node in x[start:i]:
                block.append(add(block[-1], node))
        best, before = block[i - start], block[i - start - 1]
        if best[j] == before[j]:
            i -= 1
        elif best[j] == best[j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((x[i], y[j]))
    return found[::-1]
