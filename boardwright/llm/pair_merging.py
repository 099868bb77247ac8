"""The byte-pair encoding (BPE) merge loop, implemented with a segment tree over byte positions.

The leaf at each token's start position stores ``rank * width + position`` for the pair formed by
that token and the next. Internal nodes store the minimum of their children, so the root identifies
the leftmost lowest-rank pair. A merge updates three leaves: those of the two merged tokens and that
of the preceding token. Encoding a piece of n bytes therefore takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

# Sentinel used as the rank of an out-of-vocabulary pair and as the id where no token starts.
NO_TOKEN = (1 << 31) - 1


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    size = len(piece)
    width = 1 << size.bit_length()
    sentinel_key = NO_TOKEN * width
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_pair_key(start: int) -> int:
        if next_pos[start] == size:
            return sentinel_key
        return (
            ranks.get(piece[start : next_pos[next_pos[start]]], NO_TOKEN) * width
            + start
        )

    def update_tree(position: int, key: int) -> None:
        node = width + position
        while node and tree[node] != key:
            tree[node] = key
            key = min(key, tree[node ^ 1])
            node >>= 1

    tree = [sentinel_key] * (2 * width)
    tree[width : width + size] = map(get_pair_key, range(size))
    for node in reversed(range(1, width)):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < sentinel_key:
        left = tree[1] % width
        right = next_pos[left]
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        update_tree(right, sentinel_key)
        update_tree(left, get_pair_key(left))
        if left:
            update_tree(prev_pos[left], get_pair_key(prev_pos[left]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def merge_pieces(
    byte_ids: np.ndarray, get_pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply vectorized BPE merges, with one tree per piece and one merge per piece per iteration.

    Each row holds the byte ids of one piece, padded to a power-of-two width with at least one
    :data:`NO_TOKEN`. In the result, each id is stored at the position of its token's first byte.
    """
    num_pieces, width = byte_ids.shape
    depth = width.bit_length() - 1
    tokens = byte_ids.astype(np.int64).ravel()
    positions = np.arange(len(tokens))
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)

    def get_pair_keys(starts: np.ndarray) -> np.ndarray:
        return (
            get_pair_ranks(tokens[starts], tokens[next_pos[starts]]) << depth
            | starts & width - 1
        )

    # Level 0 concatenates the leaves of all trees; each subsequent level holds the parent nodes.
    levels = [get_pair_keys(positions)]
    for _ in range(depth):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    roots = levels[-1]

    active_pieces = np.arange(num_pieces)
    while len(active_pieces := active_pieces[roots[active_pieces] >> depth < NO_TOKEN]):
        left = active_pieces << depth | roots[active_pieces] & width - 1
        right = next_pos[left]
        tokens[left], tokens[right] = roots[active_pieces] >> depth, NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        nodes = np.concatenate([prev_pos[left], left, right])
        levels[0][nodes] = keys = get_pair_keys(nodes)
        for child_level, parent_level in zip(levels, levels[1:]):
            keys = np.minimum(keys, child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = keys
    return tokens.reshape(num_pieces, width)
