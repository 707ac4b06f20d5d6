"""K-way merging of sorted runs with a loser tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class LoserTree:
    """Merges ascending runs; each step costs one comparison per level of the tree.

    Inner nodes keep the loser of the match between the runs below them, so that only the path from
    the last winner's leaf to the root is played again.  Equal values come in the order of the runs.
    """

    def __init__(self, runs: Sequence[Sequence]):
        self.runs = runs
        self.heads = [0] * len(runs)
        self.losers = [-1] * len(runs)
        self.winner = self._play(1) if runs else -1

    def _play(self, node: int) -> int:
        """The winner of the subtree; leaves are numbered from the count of runs on."""
        if node >= len(self.runs):
            return node - len(self.runs)
        left, right = self._play(2 * node), self._play(2 * node + 1)
        first, self.losers[node] = (left, right) if self._before(left, right) else (right, left)
        return first

    def _before(self, one: int, other: int) -> bool:
        if self.heads[one] == len(self.runs[one]):
            return False
        if self.heads[other] == len(self.runs[other]):
            return True
        a, b = self.runs[one][self.heads[one]], self.runs[other][self.heads[other]]
        return a < b or (a == b and one < other)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """The run and the place in it of each value, in merged order."""
        for _ in range(sum(map(len, self.runs))):
            winner = self.winner
            yield winner, self.heads[winner]
            self.heads[winner] += 1
            node = (winner + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], winner):
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.winner = winner
