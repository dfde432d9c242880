"""Weighted allocation of a total with per-party caps, in exact arithmetic."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

ExactNumber = int | Fraction


def allocate_capped_shares(
    total: ExactNumber, weights: Sequence[ExactNumber], caps: Sequence[ExactNumber]
) -> list[ExactNumber]:
    """Allocate ``total`` by weight, redistributing any excess to parties still below their cap."""
    shares: list[ExactNumber] = [0] * len(weights)
    remaining_weight = sum(weights)
    parties = (party for party, weight in enumerate(weights) if weight > 0)
    for party in sorted(
        parties, key=lambda party: Fraction(caps[party], weights[party])
    ):
        shares[party] = min(
            caps[party], Fraction(total * weights[party], remaining_weight)
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def allocate_sainte_lague(
    seats: int, votes: Sequence[ExactNumber], caps: Sequence[int]
) -> list[int]:
    """Allocate seats by the Sainte-Laguë method, with a cap per party.

    Each seat goes to the party below its cap with the highest ``votes / (2 * seats won + 1)``.
    Ties go to the earlier party, and a party with no votes gets no seats. Runtime depends on the
    number of parties, not seats, because all quotients above a safe divisor are allocated at once.
    """
    # Rounding adds less than half a seat per party, so the initial allocation cannot overshoot.
    initial_shares = allocate_capped_shares(max(seats - len(votes), 0), votes, caps)
    allocated = [math.ceil(share - Fraction(1, 2)) for share in initial_shares]

    def get_heap_entries(party: int) -> list[tuple[Fraction, int]]:
        is_eligible = votes[party] > 0 and allocated[party] < caps[party]
        return [
            (-Fraction(votes[party], 2 * allocated[party] + 1), party)
        ] * is_eligible

    heap = sorted(
        entry for party in range(len(votes)) for entry in get_heap_entries(party)
    )
    remaining_seats = seats - sum(allocated)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        for entry in get_heap_entries(party):
            heapq.heappush(heap, entry)
    return allocated
