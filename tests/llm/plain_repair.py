"""Conversation repair by plain recursion, to compare the operator with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import pairwise

from scholarflow.llm.edit_lattice import EditCosts

REPORT_COLUMNS = (
    "gaps",
    "blank",
    "duplicate",
    "truncated",
    "illegal",
    "cost",
    "audit",
    "repaired_sha256",
)


def reference_repair(
    rows: list[tuple[int | None, str, str]], costs: EditCosts = EditCosts()
) -> tuple[tuple, list[tuple]]:
    """The ``REPORTED`` values and the repaired ``(role, text)`` rows, for one conversation's ``(turn, role, text)``."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = [
        _detect_defect(role, text, [row[1:] for row in rows[:index]])
        for index, (_, role, text) in enumerate(rows)
    ]

    @cache
    def best(index: int, last: str, n_inserted: int) -> tuple[float, str, tuple]:
        """Three insertions in a row hold a pair that could be left out, so two are enough."""

        def writing(
            edit: str, cost: int, role: str, text: str
        ) -> tuple[float, str, tuple]:
            if last + role[:1] not in ("^s", "^u", "su", "ua", "au"):
                return float("inf"), "", ()
            rest = (
                best(index, role[0], n_inserted + 1)
                if edit == "I"
                else best(index + 1, role[0], 0)
            )
            return cost + rest[0], edit + rest[1], ((role, text), *rest[2])

        options = [(0 if index == len(rows) and last in "^a" else float("inf"), "", ())]
        if n_inserted < 2:
            options += [
                writing("I", costs.insert, role, "") for role in ("user", "assistant")
            ]
        if index < len(rows):
            rest = best(index + 1, last, 0)
            options.append((costs.delete + rest[0], "D" + rest[1], rest[2]))
            if faults[index] in (None, "truncated"):
                extra, (_, own_role, text) = (
                    costs.truncated if faults[index] else 0
                ), rows[index]
                options.append(writing("K", extra, own_role, text))
                options += [
                    writing("R", costs.rerole + extra, role, text)
                    for role in ("user", "assistant")
                ]
        return min(options)

    # Filling the cache from the end keeps the recursion shallow.
    for index in reversed(range(len(rows))):
        for last in "^sua":
            best(index, last, 0)
    cost, audit, repaired = best(0, "^", 0)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))

    numbers = {turn for turn, _, _ in rows if turn is not None}
    counts = Counter(faults)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(
        one[1][:1] + other[1][:1] not in ("su", "ua", "au")
        for one, other in pairwise(rows)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    report = (
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        illegal,
        cost,
        audit,
        digest,
    )
    return report, list(repaired)


def _detect_defect(role: str, text: str, earlier: list[tuple[str, str]]) -> str | None:
    visible = re.sub(r"[\x20\x09-\x0D]", "", text)
    if not visible:
        return "blank"
    if (role, text) in earlier:
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"
