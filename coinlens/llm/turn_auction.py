"""Cheapest edits that make a run of turns alternate, by the auction algorithm for
shortest paths.

Nodes are places between turns, each with what was said last; arcs are edits.  A path
grows from its start: at its end it moves on over an arc that the prices allow, or
else raises the price of the node and steps back.  Once it arrives, all cheapest
paths consist of arcs whose cost equals the difference of prices, so the first of
them by letter is found by following these.
"""

from __future__ import annotations

import math
from functools import lru_cache

#: What was said last: nothing, the system's, the user's or the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: From where the rest can still end in each state.
BEFORE = [{START}, {START, SYSTEM}, {*range(4)}, {*range(4)}]
#: Turns to insert at the end, by what was said last.
TO_CLOSE = [0, 2, 1, 0]

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
KEEPS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}


def _edits(role: str, fault: str, state: int) -> list[tuple[str, int, int, int]]:
    """Letter, turns used up, next state and cost of each edit before or at a turn
    with this role initial; ``fault`` is ``d`` if it has to go, ``t`` if truncated."""
    answer = ASSISTANT if state == USER else USER
    edits = [("D", 1, state, DELETE), ("I", 0, answer, INSERT)]
    if fault != "d":
        more = TRUNCATED if fault == "t" else 0
        if (role, state) in KEEPS:
            edits.append(("K", 1, KEEPS[role, state], more))
        edits.append(("R", 1, answer, REROLE + more))
    return edits


EDITS = {(r, f, s): _edits(r, f, s) for r in "suax" for f in "-td" for s in range(4)}


def _least(role: str, fault: str) -> int:
    return DELETE if fault != "-" else REROLE if role == "x" else 0


@lru_cache(4096)
def cheapest_edits(roles: str, faults: str, starts: tuple[int, ...]) -> list[list[tuple[int, str] | None]]:
    """Cost and edits from each of ``starts`` (by row) to each state after the last
    turn; None where there is no way.  Of equally cheap edits the first by letter."""
    return [[found[start] for found in _by_end(roles, faults, starts)] for start in starts]


def _by_end(roles: str, faults: str, starts: tuple[int, ...]) -> list[dict]:
    size = len(roles)
    least = [0] * (size + 1)
    for i in reversed(range(size)):
        least[i] = least[i + 1] + _least(roles[i], faults[i])
    return [_paths_to(end, roles, faults, starts, [p for p in least for _ in range(4)]) for end in range(4)]


def _paths_to(end: int, roles: str, faults: str, starts: tuple[int, ...], prices: list[float]) -> dict:
    """Paths to one end state.  ``prices`` never exceed an arc's cost and the price
    behind it, at first and at any time, so each start goes on with them."""
    goal = 4 * len(roles) + end

    def arcs(node: int) -> list[tuple[str, int, int]]:
        place, state = divmod(node, 4)
        if place == len(roles):
            return []
        edits = EDITS[roles[place], faults[place], state]
        return [(letter, 4 * (place + used) + to, cost) for letter, used, to, cost in edits if to in BEFORE[end]]

    found: dict = {}
    for start in starts:
        path = [start]
        while path[-1] != goal and prices[start] < math.inf:
            node = path[-1]
            price, head = min(((cost + prices[head], head) for _, head, cost in arcs(node)), default=(math.inf, -1))
            if price <= prices[node]:
                path.append(head)
            else:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
        reached = path[-1] == goal and start in BEFORE[end]
        found[start] = (int(prices[start]), _first_by_letter(start, goal, arcs, prices)) if reached else None
    return found


def _first_by_letter(start: int, goal: int, arcs, prices: list[float]) -> str:
    path, letters, dead = [start], [], set()
    while path[-1] != goal:
        node = path[-1]
        for letter, head, cost in arcs(node):
            if head not in dead and prices[node] == cost + prices[head]:
                path.append(head)
                letters.append(letter)
                break
        else:  # no cheapest path leads through here
            dead.add(path.pop())
            letters.pop()
    return "".join(letters)
