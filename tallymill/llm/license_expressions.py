"""SPDX licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Mapping

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
NO_GRANT = 1.0

# Restriction score per licence family. Labels are matched to a family by longest prefix, and
# unmatched labels score ``NO_GRANT``.
RESTRICTIONS = {
    "0bsd": PUBLIC_DOMAIN,
    "cc0": PUBLIC_DOMAIN,
    "unlicense": PUBLIC_DOMAIN,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "bsl": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "isc": PERMISSIVE,
    "mit": PERMISSIVE,
    "psf": PERMISSIVE,
    "zlib": PERMISSIVE,
    "cddl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "lgpl": WEAK_COPYLEFT,
    "mpl": WEAK_COPYLEFT,
    "agpl": COPYLEFT,
    "cc-by-sa": COPYLEFT,
    "eupl": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "odbl": COPYLEFT,
    "busl": LIMITED_USE,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
    "sspl": LIMITED_USE,
}

# Exceptions that let other code use a copyleft work without inheriting its licence.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def to_postfix(line: str) -> list[str]:
    """Convert the expression at the start of a line to postfix using the shunting-yard algorithm.

    Parsing stops when an operand is followed by anything but an operator, so a trailing comment
    delimiter or prose is allowed. Raises ``ValueError`` if the expression is malformed.
    """
    line, position = line.lower(), 0
    output, operator_stack = [], []
    expects_operand, prev_token = True, ""
    while match := _TOKEN.match(line, position):
        token, position = match[1], match.end()
        if expects_operand:
            if (
                token == ")"
                or token in _PRECEDENCE
                or (prev_token, token) == ("with", "(")
            ):
                raise ValueError(f"a licence is missing before {token!r}")
            expects_operand = token == "("
            (operator_stack if expects_operand else output).append(token)
        elif token in _PRECEDENCE:
            if token == "with" and (
                prev_token == ")" or operator_stack[-1:] == ["with"]
            ):
                raise ValueError("an exception applies to a single licence")
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
        prev_token = token
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def get_license_label(identifier: str) -> str:
    """Return the short label of a lower-case identifier, e.g. ``gpl-3`` for ``gpl-3.0-or-later``."""
    versioned_label = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier)
    return (
        re.sub(r"-[0-9.]+$", "", versioned_label)
        if identifier.startswith("cc")
        else versioned_label
    )


def get_restriction_score(label: str, restrictions: Mapping[str, float]) -> float:
    """Return the score of the longest licence family matching the label, or ``NO_GRANT``."""
    families = [
        family for family in restrictions if f"{label}-".startswith(f"{family}-")
    ]
    return restrictions[max(families, key=len)] if families else NO_GRANT


def evaluate(
    postfix: list[str], restrictions: Mapping[str, float]
) -> tuple[float, set[str]]:
    """Return the restriction score and licence labels of a postfix expression.

    ``or`` takes the less restrictive operand, ``and`` takes the more restrictive one, and ``with``
    a linking exception reduces copyleft to weak copyleft.
    """
    stack, labels = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if next_token == "with":
            if token.startswith(LINKING_EXCEPTIONS) and stack[-1] == COPYLEFT:
                stack[-1] = WEAK_COPYLEFT
        elif token in ("and", "or"):
            stack.append((max if token == "and" else min)(stack.pop(), stack.pop()))
        elif token != "with":
            labels.add(label := get_license_label(token))
            stack.append(get_restriction_score(label, restrictions))
    return stack.pop(), labels
