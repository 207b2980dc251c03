"""Merge sorted, front-coded suffix runs with a loser tree that tracks longest common prefixes (LCP).

Front coding stores each suffix as its LCP length with the previous suffix plus the remaining
*tail*. The tree (Bingmann, Eberle and Sanders, 2017) tracks the LCP of each run's head with the
suffix it last lost to. Of two heads, the one with the longer LCP sorts first. Bytes are compared
only on a tie, starting at the LCP offset, so the merge works on tails and never decodes a run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_EXHAUSTED = -1


def compute_lcp(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)


def build_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Pack columns (byte matrices or uint32 values) into one order-preserving byte key per row."""
    parts = [
        c if c.ndim == 2 else c.astype(">u4")[:, None].view(np.uint8) for c in columns
    ]
    matrix = np.hstack(parts)
    return matrix.view(f"S{matrix.shape[1]}").ravel()


def merge_runs(
    lcps: Sequence[int], tails: Sequence[bytes], run_offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs and return the suffix indices in sorted order, along with their LCP array.

    The runs are concatenated in ``lcps`` and ``tails``, delimited by ``run_offsets``.
    """
    heads = list(run_offsets[:-1])
    ends = list(run_offsets[1:])
    n_runs = len(heads)
    head_lcps = [0 if head < end else _EXHAUSTED for head, end in zip(heads, ends)]

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        """Return the ``(winner, loser)`` runs and update the loser's LCP with the winner."""
        lcp = head_lcps[left]
        if lcp != head_lcps[right] or lcp == _EXHAUSTED:
            return (left, right) if lcp >= head_lcps[right] else (right, left)
        left_tail = tails[heads[left]][lcp - lcps[heads[left]] :]
        right_tail = tails[heads[right]][lcp - lcps[heads[right]] :]
        min_length = min(len(left_tail), len(right_tail))
        differing_bits = int.from_bytes(left_tail[:min_length]) ^ int.from_bytes(
            right_tail[:min_length]
        )
        tail_lcp = min_length - (differing_bits.bit_length() + 7) // 8
        if left_tail[tail_lcp : tail_lcp + 1] > right_tail[tail_lcp : tail_lcp + 1]:
            left, right = right, left
        head_lcps[right] = lcp + tail_lcp
        return left, right

    # Node ``n`` has children ``2n`` and ``2n + 1``, and run ``r`` is leaf ``n_runs + r``.
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    order, merged_lcps, winner = [], [], winners[1]
    while head_lcps[winner] != _EXHAUSTED:
        order.append(heads[winner])
        merged_lcps.append(head_lcps[winner])
        heads[winner] += 1
        head_lcps[winner] = (
            lcps[heads[winner]] if heads[winner] < ends[winner] else _EXHAUSTED
        )
        node = n_runs + winner
        while node := node // 2:
            if head_lcps[winner] <= head_lcps[losers[node]]:
                winner, losers[node] = compare_heads(winner, losers[node])
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
