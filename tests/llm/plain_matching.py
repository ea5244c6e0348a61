"""Brute-force reference implementation of benchmark matching, for texts of plain words, names and digits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping

from scholarflow.llm.decontamination import MatchConfig

type Tokens = tuple[str, ...]


def template(tokens: Tokens) -> Tokens:
    return tuple(
        "<number>" if token.isdigit() else "<name>" if token[0].isupper() else token
        for token in tokens
    )


class ReferenceMatcher:
    def __init__(self, items: Mapping[int, str], config: MatchConfig):
        self._matching = config
        min_id_by_tokens = {
            tuple(items[item_id].split()): item_id
            for item_id in sorted(items, reverse=True)
        }
        self._items = {item_id: tokens for tokens, item_id in min_id_by_tokens.items()}
        self._families = defaultdict(list)
        for item_id in sorted(self._items):
            self._families[template(self._items[item_id])].append(item_id)
        self._holders = defaultdict(set)
        for family in self._families.values():
            for item_id, transform in self._patterns(family):
                for window in self._windows(transform(self._items[item_id])):
                    self._holders[transform, window].add(item_id)

    def find(self, text: str) -> tuple[list[int], int, int]:
        """Return the matching item ids and the total counts of matched tokens and changed slots."""
        matches = {}
        for family in self._families.values():
            max_literal_tokens = 0
            for item_id, transform in self._patterns(family):
                n_matched, n_changed = self._coverage(
                    tuple(text.split()), item_id, transform, family
                )
                if n_matched > (max_literal_tokens if transform is template else 0):
                    matches[item_id], max_literal_tokens = (n_matched, n_changed), max(
                        max_literal_tokens, n_matched
                    )
        return (
            sorted(matches),
            sum(hit[0] for hit in matches.values()),
            sum(hit[1] for hit in matches.values()),
        )

    def _patterns(self, family: list[int]) -> list[tuple[int, Callable]]:
        slot_flags = {
            token.startswith("<") for token in template(self._items[family[0]])
        }
        return [(item_id, tuple) for item_id in family] + [(family[0], template)] * (
            len(slot_flags) == 2
        )

    def _windows(self, tokens: Tokens) -> list[Tokens]:
        width = self._matching.window
        return (
            [tokens[pos : pos + width] for pos in range(len(tokens) - width + 1)]
            if len(tokens) > width
            else []
        )

    def _coverage(
        self, doc: Tokens, item_id: int, transform: Callable, family: list[int]
    ) -> tuple[int, int]:
        item = self._items[item_id]
        config = self._matching
        non_boilerplate = set(range(len(item)))
        spans = {transform(item): 0}
        for pos, (window, literal) in enumerate(
            zip(self._windows(transform(item)), self._windows(item))
        ):
            if (
                max(
                    len(self._holders[transform, window]),
                    len(self._holders[tuple, literal]),
                )
                < config.boilerplate_items
            ):
                spans.setdefault(window, pos)
            else:
                non_boilerplate -= set(range(pos, pos + config.window))

        alignments = defaultdict(dict)
        for span, pos in spans.items():
            for start in range(len(doc)):
                if transform(doc[start : start + len(span)]) == span:
                    alignments[len(span) == len(item), start - pos] |= dict(
                        enumerate(doc[start:][: len(span)], pos)
                    )
        accepted = {
            key: aligned
            for key, aligned in alignments.items()
            if transform is tuple or self._is_consistent(aligned, family)
        }
        covered = set().union(*accepted.values())
        unchanged = {
            pos
            for aligned in accepted.values()
            for pos, token in aligned.items()
            if token == item[pos]
        }
        has_min_coverage = len(covered & non_boilerplate) >= max(
            min(len(non_boilerplate), config.min_tokens), 1
        )
        if any(is_full for is_full, _ in accepted) or (
            has_min_coverage and 2 * len(unchanged) >= min(len(item), config.min_tokens)
        ):
            return len(covered), len(covered - unchanged)
        return 0, 0

    def _is_consistent(self, aligned: dict[int, str], family: list[int]) -> bool:
        slots = {
            pos: token
            for pos, token in aligned.items()
            if template((token,)) != (token,)
        }
        substitutions = {
            (tuple(self._items[member][pos] for member in family), token)
            for pos, token in slots.items()
        }
        names = [token for _, token in substitutions if not token.isdigit()]
        n_conflicts = (
            len(substitutions)
            - len({original for original, _ in substitutions})
            + len(names)
            - len(set(names))
        )
        return len(substitutions) - n_conflicts >= self._matching.min_consistency * len(
            substitutions
        )
