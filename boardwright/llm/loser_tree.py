"""K-way merge of sorted, front-coded string runs using a loser tree that skips known prefixes.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). Each node
stores the loser of its last comparison and its longest common prefix (LCP) length with the winner.
Once the overall winner is emitted, the next string of its run replays the same path. That string
and every loser on the path have a known LCP with the emitted string, and the one with the longer
LCP sorts first. Bytes are compared only on a tie, starting after the common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# Sentinel whose negative LCP makes it sort after every string.
_END_OF_RUN = (-1, b"")
_STRIDE = 12


def merge_sorted_runs(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (run index, LCP length with the previous output, string) tuples in sorted order.

    Each run encodes its strings as (LCP length with the previous string, suffix) pairs.
    """
    readers = [iter(run) for run in runs]
    num_runs = len(readers)
    heads = [b""] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    pending_runs = list(range(num_runs))
    while pending_runs:
        run = pending_runs.pop()
        lcp, suffix = next(readers[run], _END_OF_RUN)
        heads[run] = heads[run][:lcp] + suffix
        node = run + num_runs
        while node := node >> 1:
            other_run = losers[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if loser_lcps[node] > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    loser_lcps[node],
                )
            elif loser_lcps[node] == lcp >= 0:
                current = heads[run]
                other = heads[other_run]
                pos = lcp
                while (
                    (current_byte := current[pos : pos + 1])
                    == (other_byte := other[pos : pos + 1])
                    != b""
                ):
                    chunk = current[pos : pos + _STRIDE]
                    pos += len(chunk) if other.startswith(chunk, pos) else 1
                loser_lcps[node] = pos
                if other_byte < current_byte:
                    losers[node], run = run, other_run
        else:
            if lcp >= 0:
                yield run, lcp, heads[run]
                pending_runs.append(run)
