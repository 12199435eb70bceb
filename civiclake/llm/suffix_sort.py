"""Deep-shallow sorting of suffixes in numpy.

Multikey quicksort orders the suffixes by words of eight bytes down to a
shallow depth; all its partitions advance together, one pivot step at a time.
Suffixes that still agree there share a long prefix, which quicksort would read
again and again.  Each such group goes through a blind trie instead: it branches
on single bytes, so a suffix is compared in full only once.
"""

from __future__ import annotations

import numpy as np

#: Bytes ordered by quicksort.
SHALLOW = 24


def _words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number that sorts like them."""
    view = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    return view[at].astype(np.uint64)


def _quicksort(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, first): suffixes ordered to ``depth`` bytes, and whether each differs there from the one before."""
    size = len(starts)
    order = np.arange(size)
    first = np.zeros(size, bool)
    first[:1] = True
    done = np.zeros(size, np.int16)  # bytes that a suffix shares with the rest of its partition
    active = order.copy()
    while len(active):
        begin = np.flatnonzero(first[active])
        length = np.diff(begin, append=len(active))
        if (length == 1).any() or (done[active[begin]] >= depth).any():
            open_ = np.repeat((length > 1) & (done[active[begin]] < depth), length)
            active = active[open_]
            continue
        rows = order[active]
        keys = _words(data, starts[rows] + done[active])
        pivot = np.repeat(keys[begin + length // 2], length)
        low, same = keys < pivot, keys == pivot
        counts = [np.add.reduceat(x, begin, dtype=np.int64) for x in (low, same)]
        target = np.zeros(len(active), np.int64)
        offset = begin.copy()
        for part, count in ((low, counts[0]), (same, counts[1]), (~(low | same), length - counts[0] - counts[1])):
            rank = np.cumsum(part) - 1
            base = np.cumsum(count) - count
            target[part] = (rank + np.repeat(offset - base, length))[part]
            offset = offset + count
        order[active[target]] = rows
        equal = np.zeros(len(active), bool)
        equal[target] = same
        done[active[equal]] += 8
        first[active[begin + counts[0]]] = True
        after = (begin + counts[0] + counts[1])[counts[0] + counts[1] < length]
        first[active[after]] = True
    return order, first


def blind_trie(texts: list[bytes]) -> list[list[int]]:
    """Numbers of equal texts together, in the order of the texts.  All texts have the same length."""
    size = len(texts[0])
    root: list = [size, texts[0], [0]]  # a leaf: [length, text, members]; a branch: [place, {byte: child}]
    for number in range(1, len(texts)):
        text, node = texts[number], root
        while node[0] < size:  # blind: only the branching bytes are looked at
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[1] == text:
            node[2].append(number)
            continue
        gap = int.from_bytes(node[1]) ^ int.from_bytes(text)
        place, other = size - (gap.bit_length() + 7) // 8, node[1]
        parent, node = None, root
        while node[0] < place:
            parent, node = node, node[1][text[node[0]]]
        leaf = [size, text, [number]]
        if node[0] == place and place < size:
            node[1][text[place]] = leaf
            continue
        branch = [place, {other[place]: node, text[place]: leaf}]
        if parent is None:
            root = branch
        else:
            parent[1][text[parent[0]]] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if node[0] == size:
            out.append(node[2])
        else:
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
    return out


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, first): suffixes ordered by their first ``length`` bytes, and whether each differs from the one before.

    ``data`` must go on for at least eight bytes after the last suffix that is read.
    """
    shallow = min(SHALLOW, length // 8 * 8)
    order, first = _quicksort(data, starts, shallow)
    begin = np.flatnonzero(first)
    sizes = np.diff(begin, append=len(order))
    deep = sizes > 1
    if shallow < length and deep.any():
        buffer = data.tobytes()
        for at, size in zip(begin[deep].tolist(), sizes[deep].tolist()):
            rows = order[at : at + size]
            texts = [buffer[s + shallow : s + length] for s in starts[rows].tolist()]
            if texts.count(texts[0]) == size:
                continue
            place = at
            groups = blind_trie(texts)
            order[at : at + size] = rows[[i for group in groups for i in group]]
            for group in groups:
                first[place] = True
                place += len(group)
    return order, first
