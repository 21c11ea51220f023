"""Reference implementations the tests compare against."""

from __future__ import annotations


def replay(base: dict, changes: list[tuple], through: int) -> dict:
    """Apply (change_id, batch_id, op, key, name, price) rows one by one in (batch, change id) order."""
    state = dict(base)
    for change_id, batch, op, key, name, price in sorted(set(changes), key=lambda c: (c[1], c[0])):
        if batch > through:
            continue
        if op == "D":
            state.pop(key, None)
        elif op == "I":
            state[key] = (name, price)
        elif op == "U" and key in state:
            state[key] = (name, price)
    return state
