"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

# Output symbol, weight and next state.
Arc = tuple[str, float, Hashable]
# Candidate symbols at one input position, each with a weight.
WeightedSymbols = Sequence[tuple[str, float]]


class Transducer(NamedTuple):
    """Outgoing arcs by input symbol and a final weight for each state. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    final_weights: list[float]


def build_transducer(
    alphabet: Iterable[str],
    start: Hashable,
    transition: Callable[[Hashable, str], Iterable[Arc]],
    final_weight: Callable[[Hashable], float] = lambda state: 1.0,
) -> Transducer:
    """Build a transducer from the states reachable from ``start`` via ``transition``."""
    states, state_ids, arcs = [start], {start: 0}, []

    def get_or_assign_id(state: Hashable) -> int:
        if state not in state_ids:
            state_ids[state] = len(states)
            states.append(state)
        return state_ids[state]

    while len(arcs) < len(states):
        state = states[len(arcs)]
        arcs.append(
            {
                symbol: [
                    (output, weight, get_or_assign_id(target))
                    for output, weight, target in transition(state, symbol)
                ]
                for symbol in alphabet
            }
        )
    return Transducer(arcs, [final_weight(state) for state in states])


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def transition(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
        for intermediate, first_weight, first_target in first.arcs[pair[0]][symbol]:
            for output, second_weight, second_target in second.arcs[pair[1]][
                intermediate
            ]:
                yield output, first_weight * second_weight, (
                    first_target,
                    second_target,
                )

    return build_transducer(
        first.arcs[0],
        (0, 0),
        transition,
        lambda pair: first.final_weights[pair[0]] * second.final_weights[pair[1]],
    )


def total_weight(transducer: Transducer, lattice: Iterable[WeightedSymbols]) -> float:
    """Sum the weights of all paths through ``lattice`` with the forward algorithm, in time linear in its length."""
    state_weights = {0: 1.0}
    for weighted_symbols in lattice:
        next_weights = defaultdict(float)
        for state, state_weight in state_weights.items():
            for symbol, symbol_weight in weighted_symbols:
                for _, arc_weight, target in transducer.arcs[state][symbol]:
                    next_weights[target] += state_weight * symbol_weight * arc_weight
        state_weights = next_weights
    return sum(
        weight * transducer.final_weights[state]
        for state, weight in state_weights.items()
    )
