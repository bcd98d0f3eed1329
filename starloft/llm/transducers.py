"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

# Maps (state, input symbol) to (next state, output symbol, weight).
TransitionFunction = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as a transition table, where `arcs[state][symbol]` is a `TransitionFunction` result.

    Paths start in state 0, and weights are summed along a path.
    """

    arcs: tuple[tuple[tuple[int, int, float], ...], ...]

    @classmethod
    def of(
        cls,
        transition_fn: TransitionFunction,
        num_symbols: int,
        initial_state: Hashable = 0,
    ) -> "Transducer":
        """Build the transition table for all states reachable from `initial_state`."""
        state_ids = {initial_state: 0}
        states = [initial_state]
        arcs = []
        for state in states:
            transitions = [
                transition_fn(state, symbol) for symbol in range(num_symbols)
            ]
            for next_state, _, _ in transitions:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            arcs.append(
                tuple(
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in transitions
                )
            )
        return cls(tuple(arcs))

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into `other`."""

        def step_composed(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight + second_weight

        return self.of(step_composed, len(self.arcs[0]), (0, 0))

    def weights(self, symbols: Iterable[int]) -> list[float]:
        """Return the weight of each transition taken while consuming `symbols`."""
        state, weights = 0, []
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            weights.append(weight)
        return weights
