"""A chat template that round-trips losslessly for any turn content.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

A control string inside a text or role is escaped with a backslash after its first character; if it
already has backslashes there, one more is added. Other backslashes, such as those in source code,
are left unchanged.
"""

import re
from collections.abc import Iterable

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"
# Opening and closing markers for the standard roles.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# The name of a custom role is written between ROLE and TEXT.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(m for pair in ROLE_MARKERS.values() for m in pair),
    ROLE,
    TEXT,
    END_ROLE,
)

_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")


class ChatTemplate:
    """Renders and parses conversations.

    Escapes the control strings and any ``special_tokens`` that start with ``<`` or ``[``.
    """

    def __init__(self, special_tokens: Iterable[str] = ()):
        reserved = {
            *CONTROL_STRINGS,
            *(t for t in special_tokens if t[0] in "<[" and t[1:]),
        }
        lookahead = (
            r"(?=\\*+(?:"
            + "|".join(re.escape(token[1:]) for token in sorted(reserved))
            + "))"
        )
        self._to_escape = re.compile(r"([<\[])" + lookahead)
        self._escaped = re.compile(r"([<\[])\\" + lookahead)

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns; return the text and each assistant reply's span in it."""
        segments = [BOS_TOKEN]
        length = len(BOS_TOKEN)
        reply_spans = []
        for role, text in turns:
            opening, closing = ROLE_MARKERS.get(role) or (
                ROLE + self.escape(role) + TEXT,
                END_ROLE,
            )
            body = self.escape(text)
            start = length + len(opening)
            if role == ASSISTANT:
                reply_spans.append((start, start + len(body)))
            segments += [opening, body, closing]
            length = start + len(body) + len(closing)
        return "".join(segments), reply_spans

    def read_turns(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into ``(role, text)`` turns."""
        segments = _CONTROL_PATTERN.split(rendered)
        turns = []
        for before, marker, after in zip(
            segments[0::2], segments[1::2], segments[2::2], strict=False
        ):
            if marker in _ROLE_BY_MARKER:
                turns.append((_ROLE_BY_MARKER[marker], self.unescape(after)))
            elif marker == TEXT:
                turns.append((self.unescape(before), self.unescape(after)))
        return turns
