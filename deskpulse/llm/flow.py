"""Data mix planning: allocate a token target to each source and decide which documents supply it."""

from collections import deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
# A membership pattern: the sources that a document belongs to.
Pattern = tuple[Source, ...]

# Number of times a pattern's marginal cost increases in each pass over it.
STEPS_PER_PASS = 20


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_repeats`` times its size and redistributing the excess.

    A source with no weight gets a target of zero. If all others reach their cap, part of the budget stays unallocated.
    """
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("neither the budget nor a weight may be negative")
    weighted = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(weighted.values())
    for source in sorted(weighted, key=lambda source: sizes[source] / weighted[source]):
        targets[source] = min(
            budget_left * weighted[source] / weight_left,
            Fraction(max_repeats * sizes[source]),
        )
        budget_left -= targets[source]
        weight_left -= weighted[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the token flow from each pattern to its sources, filling as much of the quotas as possible at least cost.

    A pattern's capacity grows in steps to ``max_repeats`` times its size, and the cost per token rises with each step.
    No other edge has a cost, so the shortest augmenting paths start from the lowest step with residual capacity:
    saturating the steps in order is the successive shortest path algorithm for any convex costs.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            network.fill(pattern, size * step // STEPS_PER_PASS)
    return {pattern: network.given_by(pattern) for pattern in sizes}


class _FlowNetwork:
    """Tracks the flow from patterns to sources and each source's remaining quota."""

    def __init__(self, patterns: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.wanted = {
            source: quotas.get(source, 0) for pattern in patterns for source in pattern
        }
        self.received: dict[Source, dict[Pattern, int]] = {
            source: {} for source in self.wanted
        }
        # Sources from which no unmet quota is reachable. This is permanent, so later searches skip them.
        self.closed: set[Source] = set()

    def given_by(self, pattern: Pattern) -> dict[Source, int]:
        return {
            source: self.received[source][pattern]
            for source in pattern
            if pattern in self.received[source]
        }

    def fill(self, pattern: Pattern, capacity: int) -> None:
        """Augment a pattern's outflow up to ``capacity``, rerouting other patterns to other sources as needed."""
        residual = capacity - sum(self.given_by(pattern).values())
        while residual and (path := self._path(pattern)):
            (_, first_source), *reroutes = path
            back_edges = [
                (rerouted, prev) for (_, prev), (rerouted, _) in zip(path, reroutes)
            ]
            sink = reroutes[-1][1] if reroutes else first_source
            amount = min(
                residual,
                self.wanted[sink],
                *(self.received[prev][rerouted] for rerouted, prev in back_edges),
            )
            for supplier, source in path:
                self.received[source][supplier] = (
                    self.received[source].get(supplier, 0) + amount
                )
            for rerouted, prev in back_edges:
                self.received[prev][rerouted] -= amount
                if not self.received[prev][rerouted]:
                    del self.received[prev][rerouted]
            self.wanted[sink] -= amount
            residual -= amount

    def _path(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Find a shortest augmenting path to an unmet quota by breadth-first search.

        Each pattern after the first is rerouted away from the previous source on the path.
        """
        paths = {
            source: [(pattern, source)]
            for source in pattern
            if source not in self.closed
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.wanted[source]:
                return paths[source]
            for supplier in self.received[source]:
                for neighbor in supplier:
                    if neighbor not in paths and neighbor not in self.closed:
                        paths[neighbor] = [*paths[source], (supplier, neighbor)]
                        queue.append(neighbor)
        self.closed.update(paths)
        return []
