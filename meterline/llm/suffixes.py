"""Suffix sorting: of whole strings, by a difference cover of three after Kärkkäinen and Sanders, and of chosen suffixes up to a depth."""

from __future__ import annotations

import numpy as np


def sorted_names(*letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of tuples of non-negative letters, and their ranks from 1; equal tuples share one."""
    sizes = [int(x.max(initial=0)) + 1 for x in letters]
    keys = [letters[0].astype(np.int64)]
    room = sizes[0]
    for letter, size in zip(letters[1:], sizes[1:]):
        if room * size < 2**63:
            keys[-1] = keys[-1] * size + letter
            room *= size
        else:
            keys.append(letter.astype(np.int64))
            room = size
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) + 1
    return order, names


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """Positions of a string of non-negative letters, in the order of the suffixes that start there."""
    n = len(letters)
    if n < 2:
        return np.arange(n)
    if n % 3 == 1:  # the last triple of the first third has to end behind the string
        order = suffix_order(np.append(letters + 1, 0))
        return order[order < n]
    text = np.concatenate([letters + 1, [0, 0, 0]])
    at = np.concatenate([np.arange(1, n, 3), np.arange(2, n, 3)])
    order, names = sorted_names(text[at], text[at + 1], text[at + 2])
    if names[order[-1]] < len(at):
        order = suffix_order(names)
    sampled = at[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = np.arange(1, len(at) + 1)

    # Suffixes at multiples of three, and how many sampled ones come before each.
    rest = np.arange(0, n, 3)
    rest = rest[sorted_names(text[rest], rank[rest + 1])[0]]
    before = np.zeros(len(rest), np.int64)
    for third in (1, 2):
        others = sampled[sampled % 3 == third]
        both = np.concatenate([others, rest])
        keys = (text[both], rank[both + 1]) if third == 1 else (text[both], text[both + 1], rank[both + 2])
        names = sorted_names(*keys)[1]
        before += np.searchsorted(names[:len(others)], names[len(others):])
    return np.insert(sampled, before, rest)


def prefix_order(text: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes that start at the given bytes, by their first `depth` bytes, and which differ there from the one before."""
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))
    order, new = np.arange(len(at)), np.arange(len(at)) == 0
    for done in range(0, depth, 8):
        # Only suffixes that agree so far are sorted on, by eight more bytes.
        tied = np.flatnonzero(~new | ~np.append(new[1:], True)[:len(new)])
        if not len(tied):
            break
        word = words[at[order[tied]] + done].astype(np.uint64) >> np.uint64(8 * max(done + 8 - depth, 0))
        group = np.cumsum(new[tied])
        by_word = np.argsort(word)
        ranked = word[by_word]
        rank = np.empty(len(tied), np.int64)
        rank[by_word] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
        key = group * len(tied) + rank
        sort = np.argsort(key)
        order[tied], key = order[tied][sort], key[sort]
        new[tied] = np.append(True, key[1:] != key[:-1])
    return order, new
