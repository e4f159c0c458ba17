"""A chat template grammar, with a renderer that validates its output by parsing it back.

    conversation = turn*
    turn         = START role "\\n" content END "\\n"

Control strings must not appear unescaped in a role or content. They are escaped by inserting a
backslash after the first character, and the parser removes one such backslash. A line feed in a
role is encoded as ``%0A``.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple


class ChatSyntaxError(ValueError):
    """Raised when text does not follow the template's grammar."""


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its escaped content in the rendered text."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    """A template defined by turn delimiters and other ``reserved`` strings; defaults to ChatML."""

    def __init__(
        self,
        start: str = "<|im_start|>",
        end: str = "<|im_end|>",
        reserved: tuple[str, ...] = ("<|endoftext|>",),
    ) -> None:
        control_strings = (start, end, *reserved)
        if any(
            len(text) < 2 or "\\" in text or "\n" in text for text in control_strings
        ):
            raise ValueError(
                "control strings need two characters and no backslash or line feed"
            )
        self.start, self.end = start, end
        self._control = re.compile("|".join(map(re.escape, control_strings)))
        lookarounds = [
            rf"(?<={re.escape(text[0])})(?={{}}{re.escape(text[1:])})"
            for text in control_strings
        ]
        escape_pattern = "|".join(lookarounds)
        self._in_control = re.compile(escape_pattern.replace("{}", ""))
        self._in_control_or_escape = re.compile(escape_pattern.replace("{}", r"\\*"))
        self._escape_mark = re.compile(
            "(?:" + escape_pattern.replace("{}", r"\\+") + r")\\"
        )

    def render(self, turn: Turn) -> tuple[str, ParsedTurn]:
        """Render ``turn`` with the least escaping that round-trips; return the text and parse."""
        for role, content in self._escapings(turn):
            rendered = f"{self.start}{role}\n{content}{self.end}\n"
            with suppress(ChatSyntaxError):
                parsed_turns = self.parse(rendered)
                if [parsed.turn for parsed in parsed_turns] == [turn]:
                    return rendered, parsed_turns[0]
        raise ChatSyntaxError(
            f"the template's control strings cannot be escaped in {turn!r:.200}"
        )

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        turns, position = [], 0
        while position < len(rendered):
            if not rendered.startswith(self.start, position):
                raise ChatSyntaxError(f"expected {self.start} at {position}")
            role_start = position + len(self.start)
            control = self._control.search(rendered, role_start)
            if not control or not rendered.startswith(f"{self.end}\n", control.start()):
                raise ChatSyntaxError(
                    f"the turn at {position} does not close with {self.end}"
                )
            role, line_feed, content = rendered[role_start : control.start()].partition(
                "\n"
            )
            if not line_feed:
                raise ChatSyntaxError(
                    f"the turn at {position} has no line for its role"
                )
            role = self.unescape(role).replace("%0A", "\n").replace("%25", "%")
            turn = Turn(role, self.unescape(content))
            turns.append(
                ParsedTurn(turn, control.start() - len(content), control.start())
            )
            position = control.start() + len(self.end) + 1
        return turns

    def unescape(self, content: str) -> str:
        """Remove escaping from rendered content to recover the original text."""
        return self._escape_mark.sub("", content) if "\\" in content else content

    def _escapings(self, turn: Turn) -> Iterator[tuple[str, str]]:
        """Yield ``(role, content)`` candidates with increasing levels of escaping.

        The first is unescaped, the second escapes control strings, and the third also escapes
        text that already looks like an escape sequence.
        """
        yield turn
        for pattern, role in (
            (self._in_control, turn.role),
            (self._in_control_or_escape, turn.role.replace("%", "%25")),
        ):
            yield pattern.sub(r"\\", role.replace("\n", "%0A")), pattern.sub(
                r"\\", turn.text
            )
