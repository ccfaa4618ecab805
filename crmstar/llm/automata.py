"""Running many texts through one finite automaton at the same time.

A transition table holds, for each state and symbol, the next state in the
low 24 bits and a count in the bits above.  Texts are cut into segments, and
one numpy step moves every segment on by one symbol.
"""

from __future__ import annotations

import numpy as np

#: Segments end at the first white space after so many bytes.
SEGMENT = 512
#: Symbols before a border from which its state is guessed.
WARM_UP = 48
STATE_BITS = 24
_STATE = (1 << STATE_BITS) - 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each segment of ``data``, and the text that it belongs to.

    ``bounds`` are the texts' starts and the last end.  Cuts depend on the
    text alone: they lie at white space, so no word is cut.
    """
    lengths = np.diff(bounds)
    pieces = np.maximum(1, -(-lengths // SEGMENT))
    owner = np.repeat(np.arange(len(lengths)), pieces)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = bounds[owner] + (np.arange(len(owner)) - first) * SEGMENT
    spaces = np.append(np.flatnonzero(_IS_SPACE[data]), len(data))
    cut = spaces[np.searchsorted(spaces, at)]
    starts = np.where(at == bounds[owner], at, np.minimum(cut, bounds[owner + 1]))
    fresh = np.append(True, (np.diff(starts) > 0) | (np.diff(owner) > 0)) if len(owner) else np.zeros(0, bool)
    return starts[fresh], owner[fresh]


def run(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray,
        start_state: int | np.ndarray = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sum of counts and last state for each segment ``symbols[start:end]``."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, width, flat = starts[order], table.shape[1], table.ravel()
    state = np.broadcast_to(np.asarray(start_state, np.int64), len(order))[order]
    total = np.zeros(len(order), np.int64)
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for step, n in enumerate(running):
        moved = flat[state[:n] * width + symbols[at[:n] + step]]
        state[:n] = moved & _STATE
        total[:n] += moved >> STATE_BITS
    counts, last = np.empty_like(total), np.empty_like(state)
    counts[order], last[order] = total, state
    return counts, last


def run_on(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`run`, but a segment starts in the state in which the one before it ended.

    Segments marked ``first`` start in state 0.  The state at each border is
    guessed from the last symbols before it; segments with a wrong guess run
    again, until every border agrees.
    """
    n = len(starts)
    guess = np.zeros(n, np.int64)
    inner = np.flatnonzero(~first)
    guess[inner] = run(table, symbols, np.maximum(starts[inner - 1], ends[inner - 1] - WARM_UP), ends[inner - 1])[1]
    counts, last = run(table, symbols, starts, ends, guess)
    while len(wrong := inner[guess[inner] != last[inner - 1]]):
        guess[wrong] = last[wrong - 1]
        counts[wrong], last[wrong] = run(table, symbols, starts[wrong], ends[wrong], guess[wrong])
    return counts, last
