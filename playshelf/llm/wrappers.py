"""Wrapper induction: infer union-free regular expressions over HTML token streams.

A wrapper is a sequence of text slots, elements and groups, each of which may be optional or
repeated. It is generalised by aligning it with another page or wrapper (Crescenzi, Mecca and
Merialdo 2001). Text mismatches make a slot variable, consecutive repeats of a sequence become a
repeated group, and nodes present on only one side become optional.
"""

import functools
import itertools
import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh64_intdigest

from playshelf.llm.html_tokens import CLOSE, OPEN, tokenize

# Maximum number of siblings in a repeated group.
MAX_PERIOD = 4


class Slot(NamedTuple):
    """Text slot statistics: page count, total characters and hashes of texts common to all pages.

    `blocks` holds the indices of the current page's text blocks that fill the slot.
    """

    pages: int
    chars: int
    constants: frozenset[int]
    blocks: tuple[int, ...] = ()


class Node(NamedTuple):
    """A text slot, element or sibling group. A group's label is its child labels in parentheses."""

    label: str
    children: tuple["Node", ...] = ()
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")


class SlotKey(NamedTuple):
    """Identifies a slot across a host's pages without aligning them. `path` is a hash."""

    path: int
    is_title: bool = False


EMPTY = Node("page")

_Combine = Callable[[Sequence[Slot]], Slot]
_label = attrgetter("label")


def page_wrapper(html: str) -> tuple[Node, list[str]]:
    """Parse a page into its wrapper and its text blocks in document order."""
    blocks, stack, children = [], [], []
    for kind, value in tokenize(html):
        if kind == OPEN:
            stack.append((value, children))
            children = []
        elif kind == CLOSE:
            collapsed = _collapse_repeats(children)
            label, children = stack.pop()
            children.append(Node(label, collapsed))
        else:
            slot = Slot(1, len(value), frozenset([text_hash(value)]), (len(blocks),))
            children.append(Node(kind, (), slot))
            blocks.append(value)
    return Node(EMPTY.label, _collapse_repeats(children)), blocks


def merge_wrappers(*wrappers: Node) -> Node:
    """Return a wrapper that matches every page matched by any input wrapper."""
    return _merge_nodes(wrappers, _merge_slots_across_pages)


def fill_slots(wrapper: Node, page: Node) -> Node:
    """Assign a page's blocks to a wrapper's slots, generalising the wrapper if needed."""
    return _merge_nodes(
        [wrapper, page], lambda slots: Slot(*slots[0][:3], slots[1].blocks)
    )


def index_slots_by_key(wrapper: Node) -> dict[SlotKey, Slot]:
    """Index each slot of a page, or of structurally identical pages, under two keys.

    The first key is the slot's label path. The second adds the structure signature of its element's
    parent, which distinguishes a notice from an article when both are paragraphs in a plain div.
    """
    slots_by_key = defaultdict(list)

    def visit(element: Node, path: int, parent_signature: int) -> None:
        children = list(_iter_children(element))
        signature = text_hash(" ".join(sorted(set(map(_label, children))))) >> 1
        for child in children:
            child_path = text_hash(f"{path} {child.label}") >> 1
            if child.slot:
                slots_by_key[
                    SlotKey(child_path, element.label.partition(".")[0] == "h1")
                ].append(child.slot)
                slots_by_key[SlotKey(child_path ^ parent_signature)].append(child.slot)
            else:
                visit(child, child_path, signature)

    visit(wrapper, 0, 1)
    return {
        key: _merge_slots_within_page(slots)._replace(pages=slots[0].pages)
        for key, slots in slots_by_key.items()
    }


def lookup_slot_stats(
    page: Node, texts: list[str], slot_stats: dict[int, Slot]
) -> dict[int, Slot]:
    """Map each block index to its slot statistics.

    Prefer a slot in which the block's text is constant, then the one with fewer characters.
    """
    candidates = defaultdict(list)
    for key, page_slot in index_slots_by_key(page).items():
        if slot := slot_stats.get(key.path):
            for block_index in page_slot.blocks:
                candidates[block_index].append(slot._replace(blocks=page_slot.blocks))

    def select_best_slot(block_index: int) -> Slot:
        block_hash = text_hash(texts[block_index])
        return min(
            candidates[block_index],
            key=lambda slot: (block_hash not in slot.constants, slot.chars),
        )

    return {block_index: select_best_slot(block_index) for block_index in candidates}


def text_hash(text: str) -> int:
    return xxh64_intdigest(text.encode())


def pattern(node: Node) -> str:
    """Render a wrapper as a pattern string, e.g. `<ul>(<li>#links</li>)+</ul>`."""
    body = "".join(map(pattern, node.children))
    if node.slot:
        body = node.label
    elif not node.is_group:
        body = f"<{node.label}>{body}</{node.label.partition('.')[0]}>"
    if node.repeated:
        return f"({body})*" if node.optional else f"({body})+"
    return f"({body})?" if node.optional else body


def to_json(node: Node) -> str:
    return json.dumps(node, default=sorted, separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialize a wrapper, leaving each slot's `blocks` empty."""

    def build_node(label: str, children: list, slot: list | None, *flags: bool) -> Node:
        slot = slot and Slot(slot[0], slot[1], frozenset(slot[2]))
        return Node(
            label, tuple(build_node(*child) for child in children), slot, *flags
        )

    return build_node(*json.loads(text))


def _merge_slots_within_page(slots: Sequence[Slot]) -> Slot:
    _, chars, constants, blocks = zip(*slots)
    return Slot(
        1, sum(chars), frozenset().union(*constants), tuple(itertools.chain(*blocks))
    )


def _merge_slots_across_pages(slots: Sequence[Slot]) -> Slot:
    pages, chars, constants, _ = zip(*slots)
    return Slot(sum(pages), sum(chars), frozenset.intersection(*constants))


def _iter_children(node: Node) -> Iterator[Node]:
    """Yield an element's direct child slots and elements, flattening groups."""
    for child in node.children:
        yield from _iter_children(child) if child.is_group else [child]


def _structure_signature(node: Node) -> tuple:
    """Return a key that distinguishes same-label siblings, e.g. plain menu and article divs."""
    return node.label, frozenset(map(_label, node.children))


def _collapse_repeats(nodes: list[Node]) -> tuple[Node, ...]:
    """Collapse consecutive matching siblings, or sibling sequences, into one repeated node."""
    if len(nodes) < 2:
        return tuple(nodes)
    nodes = [
        _make_repeated_node(list(run))
        for _, run in itertools.groupby(nodes, _structure_signature)
    ]
    for period in range(2, min(MAX_PERIOD, len(nodes) // 2) + 1):
        signatures, collapsed, pos = list(map(_structure_signature, nodes)), [], 0
        while pos < len(nodes):
            end = pos + period
            while signatures[end : end + period] == signatures[pos : pos + period]:
                end += period
            if end > pos + period:
                groups = [
                    _make_group_node(nodes[start : start + period])
                    for start in range(pos, end, period)
                ]
                collapsed.append(_make_repeated_node(groups))
                pos = end
            else:
                collapsed.append(nodes[pos])
                pos += 1
        nodes = collapsed
    return tuple(nodes)


def _make_repeated_node(run: list[Node]) -> Node:
    return (
        run[0]
        if len(run) == 1
        else _merge_nodes(run, _merge_slots_within_page)._replace(repeated=True)
    )


def _make_group_node(nodes: Sequence[Node]) -> Node:
    return Node(f"({' '.join(map(_label, nodes))})", tuple(nodes))


def _merge_nodes(nodes: Sequence[Node], combine: _Combine) -> Node:
    """Merge nodes with the same label: in one pass if their child labels match, else pairwise."""
    labels, child_lists, slots, optional, repeated = zip(*nodes)
    if slots[0]:
        return Node(labels[0], (), combine(slots), any(optional), any(repeated))
    if len({tuple(map(_label, child_list)) for child_list in child_lists}) == 1:
        children = tuple(
            _merge_nodes(aligned, combine) for aligned in zip(*child_lists)
        )
    else:
        children = functools.reduce(
            lambda left, right: _align(
                _align_groups(left, right), _align_groups(right, left), combine
            ),
            child_lists,
        )
    return Node(labels[0], children, None, any(optional), any(repeated))


def _align_groups(nodes: Sequence[Node], other_nodes: Sequence[Node]) -> Sequence[Node]:
    """For each group found only in `other_nodes`, group the first matching sequence in `nodes`."""
    labels = list(map(_label, nodes))
    for group in other_nodes:
        if group.is_group and group.label not in labels:
            child_labels = list(map(_label, group.children))
            for start in range(len(nodes)):
                if labels[start : (end := start + len(child_labels))] == child_labels:
                    nodes = [
                        *nodes[:start],
                        _make_group_node(nodes[start:end]),
                        *nodes[end:],
                    ]
                    labels[start:end] = [group.label]
                    break
    return nodes


def _align(
    left: Sequence[Node],
    right: Sequence[Node],
    combine: _Combine,
    keys: tuple = (_structure_signature, _label),
) -> tuple[Node, ...]:
    """Merge nodes that match on the first key, then align unmatched ranges on the next key."""
    if not (keys and left and right):
        return tuple(node._replace(optional=True) for node in (*left, *right))
    matcher = SequenceMatcher(None, list(map(keys[0], left)), list(map(keys[0], right)))
    aligned = []
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        segments = left[left_start:left_end], right[right_start:right_end]
        if opcode == "equal":
            aligned += [_merge_nodes(pair, combine) for pair in zip(*segments)]
        else:
            aligned += _align(*segments, combine, keys[1:])
    return tuple(aligned)
