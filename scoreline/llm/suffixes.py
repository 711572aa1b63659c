"""Long repeats in a piece of text, from its suffix array and Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

# No UTF-8 text contains this byte, so it can stand between texts.
BORDER = 0xFF

# Prefixes of this length are told apart by the suffix sort already; the search starts there.
_KNOWN_PREFIX = 32


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` bytes or more, equal ones by position.

    Also tells at which places of that order the first 32 bytes change.  Ranks
    of ``n`` bytes give ranks of ``2 n``; only suffixes that are still tied are
    sorted again.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.zeros(size, np.uint64)
    for step in range(8):
        keys = (keys << np.uint64(8)) | padded[step : step + size]
    order = np.argsort(keys)
    rank = np.zeros(size + depth * 2, np.int64)
    fresh = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0)) + 1
    tied = order[~fresh | np.append(~fresh[1:], False)]
    known, short = 8, None
    while known < depth:
        if len(tied):
            own = rank[tied]
            keys = (own.astype(np.uint64) << np.uint64(32)) | rank[tied + known].astype(np.uint64)
            order = np.argsort(keys)
            tied, keys, own = tied[order], keys[order], own[order]
            places = np.arange(len(tied))
            group = np.concatenate([[True], own[1:] != own[:-1]])
            fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
            begun = np.maximum.accumulate(np.where(group, places, 0))
            rank[tied] = own + np.maximum.accumulate(np.where(fresh, places, 0)) - begun
            tied = tied[~fresh | np.append(~fresh[1:], False)]
        known *= 2
        if known == _KNOWN_PREFIX:
            short = rank[:size].copy()
    suffixes = np.argsort(rank[:size], kind="stable")
    changes = np.concatenate([[True], short[suffixes][1:] != short[suffixes][:-1]])
    return suffixes, changes


def expand_intervals(last_column: np.ndarray, changes: np.ndarray, length: int) -> np.ndarray:
    """Where neighbouring suffixes differ within their first ``length`` bytes.

    ``changes`` says this for the first 32 bytes.  Putting one more byte before
    a prefix maps its suffixes, by that byte, into one interval each, in the
    same order.  So two suffixes that follow each other there differ one byte
    later than the first change between the two places they come from.  Going
    breadth-first from the newest changes, common prefixes are settled in
    increasing order, and the search ends at ``length``.
    """
    size = len(last_column)
    order = np.argsort(last_column, kind="stable")
    target = np.empty(size, np.int64)
    target[order] = np.arange(size)
    before = np.full(size, -1)
    same = last_column[order][1:] == last_column[order][:-1]
    before[order[1:][same]] = order[:-1][same]

    cut = changes.copy()
    seen = np.concatenate([[0], np.cumsum(cut)])
    changed = (before < 0) | (seen[1:] - seen[before + 1] > 0)
    newest = target[changed]
    newest = newest[~cut[newest]]
    cut[newest] = True

    # Places whose byte last occurred further up wait for a change anywhere in between.
    waiting = np.flatnonzero(~changed & (before < np.arange(size) - 1))
    spans = waiting - before[waiting]
    total = int(spans.sum())
    within = np.arange(total) - np.repeat(np.cumsum(spans) - spans, spans)
    watched = np.repeat(before[waiting] + 1, spans) + within
    by_place = np.argsort(watched, kind="stable")
    watched, waiting = watched[by_place], np.repeat(waiting, spans)[by_place]

    direct = before == np.arange(size) - 1
    for _ in range(_KNOWN_PREFIX + 1, length):
        if not len(newest):
            break
        first, last = np.searchsorted(watched, newest), np.searchsorted(watched, newest, side="right")
        counts = last - first
        picked = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        reached = np.concatenate([target[newest[direct[newest]]], target[waiting[picked]]])
        newest = np.unique(reached[~cut[reached]])
        cut[newest] = True
    return cut


def repeated_starts(text: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next ``length`` bytes also start elsewhere.

    ``weights`` says how often the string at each position occurs in the data
    behind ``text``; positions of weight 0 cannot start a string.
    """
    suffixes, changes = sort_suffixes(text, length)
    cut = expand_intervals(text[suffixes - 1], changes, length)
    interval = np.cumsum(cut) - 1
    often = np.bincount(interval, weights[suffixes]) > 1
    repeated = np.zeros(len(text), bool)
    repeated[suffixes] = often[interval]
    return repeated & (weights > 0)
