"""Extract ``IN (SELECT ...)`` predicates from a SQL condition so they can be rewritten as joins."""

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

# Matches a comment (not captured), or captures a quoted string, a word or a single symbol.
SQL_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|[\w.]+|\S)""",
    re.DOTALL,
)
NESTING_DELTAS = {"(": 1, "CASE": 1, ")": -1, "END": -1}
# Tokens that can directly precede the left operand of an IN predicate.
SEPARATORS = {",", "AND", "OR", "NOT", "WHEN", "THEN", "ELSE"}


class SubqueryLookup(NamedTuple):
    """A ``value [NOT] IN members`` subquery predicate and its character offsets in a condition."""

    start: int
    end: int
    value: str
    members: str
    negated: bool

    def join(self, alias: str) -> str:
        """Return a LEFT JOIN clause whose ``alias`` column is non-null where ``value`` matches."""
        distinct_sql = f"SELECT DISTINCT {alias} FROM {self._table(alias)} WHERE {alias} IS NOT NULL"
        return f"LEFT JOIN ({distinct_sql}) ON {alias} <=> ({self.value})"

    def outcome(self, alias: str) -> str:
        """Return the SQL expression that replaces the predicate after the join.

        Follows three-valued logic: a non-match is null if the value or any member is null, unless
        the subquery is empty.
        """
        non_match_is_false = (
            f"CASE (SELECT max(IF({alias} IS NULL, 2, 1)) FROM {self._table(alias)}) "
            f"WHEN 2 THEN false WHEN 1 THEN ({self.value}) IS NOT NULL ELSE true END"
        )
        in_expr = f"CASE WHEN {alias} IS NOT NULL THEN true WHEN {non_match_is_false} THEN false END"
        return f"(NOT {in_expr})" if self.negated else f"({in_expr})"

    def _table(self, alias: str) -> str:
        return f"{self.members} AS members({alias})"


def find_lookups(condition: str) -> Iterator[SubqueryLookup]:
    """Yield a valid condition's IN-subquery predicates in order, except those inside a subquery."""
    tokens = [token for token in SQL_TOKEN_PATTERN.finditer(condition) if token[1]]
    words = [token[1].upper() for token in tokens]
    depths = list(accumulate(NESTING_DELTAS.get(word, 0) for word in words))
    value_starts, pos = {0: 0}, 0
    while pos < len(words) - 1:
        word, next_word, depth = words[pos], words[pos + 1], depths[pos]
        if (
            word == "("
            and next_word in ("SELECT", "WITH")
            and depth - 1 in depths[pos:]
        ):
            close_pos = depths.index(depth - 1, pos)
            if pos > 1 and words[pos - 1] == "IN":
                negated = words[pos - 2] == "NOT"
                start = tokens[value_starts.get(depth - 1, 0)].start()
                end = tokens[close_pos].end()
                value = condition[start : tokens[pos - 2 - negated].end()]
                yield SubqueryLookup(
                    start, end, value, condition[tokens[pos].start() : end], negated
                )
            pos = close_pos
        elif NESTING_DELTAS.get(word) == 1 or (
            word in SEPARATORS and next_word != "IN"
        ):
            value_starts[depth] = pos + 1
        pos += 1
