"""Chat templates. A template is any function from a list of messages to a string, and is treated as a black box."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Message]], str]

# Opening and closing delimiters for each standard role, followed by the name and end delimiters for custom roles.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
NAME_START = "[ROLE]"
NAME_END = "[/ROLE]"
OTHER_END = "[/TURN]"
CONTROL_STRINGS = (
    *(delim for pair in TURN_DELIMITERS.values() for delim in pair),
    NAME_START,
    NAME_END,
    OTHER_END,
)

_ROLES = {opening: role for role, (opening, _) in TURN_DELIMITERS.items()}
_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
# Matches the first character of a control string, allowing any number of backslashes after that character.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)
_TO_ESCAPE = re.compile(f"({_CONTROL_START_PATTERN})")
_ESCAPED = re.compile(rf"({_CONTROL_START_PATTERN})\\")


def escape(text: str) -> str:
    r"""Escape control strings by inserting a backslash: `[INST]` becomes `[\INST]`, which becomes `[\\INST]`."""
    return _TO_ESCAPE.sub(r"\1\\", text) if "[" in text or "<" in text else text


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def bracket_template(messages: Sequence[Message]) -> str:
    """Wrap each turn in its role's delimiters, escaping control strings in the text to prevent delimiter injection."""
    turns = []
    for role, text in messages:
        opening, closing = TURN_DELIMITERS.get(role) or (
            f"{NAME_START}{escape(role)}{NAME_END}",
            OTHER_END,
        )
        turns.append(f"{opening}{escape(text)}{closing}")
    return "".join(turns)


def parse_bracketed(formatted: str) -> Iterator[Message]:
    """Parse the output of `bracket_template` back into messages."""
    segments = _CONTROL.split(formatted)
    for i in range(1, len(segments), 2):
        if segments[i] in _ROLES:
            yield Message(_ROLES[segments[i]], unescape(segments[i + 1]))
        elif segments[i] == NAME_END:
            yield Message(unescape(segments[i - 1]), unescape(segments[i + 1]))
