"""Weighted finite-state transducers that rewrite a sequence of symbols one by one.

Each reads one symbol and writes one, and adds the weight of the arc it takes. Where several
arcs fit, all are followed; the answer is the heaviest path that ends in a final state.
``compose`` joins two transducers into one that acts like the first followed by the second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce


@dataclass
class Transducer:
    """``arcs[state][symbol]`` lists what may be written, the weight and the next state.
    Every transducer starts in state 0."""

    arcs: list[dict[str, list[tuple[str, float, int]]]]
    final: frozenset[int]

    def run(self, symbols: Iterable[str]) -> tuple[float, tuple[str, ...]] | None:
        """Weight and written symbols of the heaviest path, or None if no path is accepted."""
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for symbol in symbols:
            ahead: dict[int, tuple[float, tuple]] = {}
            for state, (weight, written) in paths.items():
                for out, more, after in self.arcs[state].get(symbol, ()):
                    if after not in ahead or weight + more > ahead[after][0]:
                        ahead[after] = weight + more, (written, out)
            paths = ahead
        ends = [path for state, path in paths.items() if state in self.final]
        if not ends:
            return None
        weight, linked = max(ends, key=lambda path: path[0])
        written = []
        while linked:
            linked, out = linked
            written.append(out)
        return weight, tuple(reversed(written))


def transducer(symbols: Iterable[str], states: int, final: Iterable[int], step: Callable[[int, str], Sequence[tuple]]) -> Transducer:
    """Build a transducer from ``step(state, symbol)``, which lists (written, next state) or
    (written, next state, weight)."""
    arcs = [{s: [(out, *(weight or (0.0,)), after) for out, after, *weight in step(state, s)] for s in symbols} for state in range(states)]
    return Transducer(arcs, frozenset(final))


def compose(*parts: Transducer) -> Transducer:
    """One transducer that does what ``parts`` do one after the other."""

    def join(first: Transducer, second: Transducer) -> Transducer:
        numbers, arcs, todo = {(0, 0): 0}, [], [(0, 0)]
        for a, b in todo:  # grows while pairs of states are reached for the first time
            here: dict[str, list[tuple[str, float, int]]] = {}
            for symbol, ways in first.arcs[a].items():
                for middle, weight, next_a in ways:
                    for out, more, next_b in second.arcs[b].get(middle, ()):
                        pair = next_a, next_b
                        if pair not in numbers:
                            numbers[pair] = len(numbers)
                            todo.append(pair)
                        here.setdefault(symbol, []).append((out, weight + more, numbers[pair]))
            arcs.append(here)
        return Transducer(arcs, frozenset(n for (a, b), n in numbers.items() if a in first.final and b in second.final))

    return reduce(join, parts)
