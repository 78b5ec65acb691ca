"""Chat template rendering and parsing, with escaping to prevent delimiter injection."""

import re
from collections.abc import Iterable, Iterator

# Opening and closing delimiters per role. Other roles use [ROLE]role[TEXT]text[/TEXT].
ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_MARK, TEXT_MARK, END_MARK = "[ROLE]", "[TEXT]", "[/TEXT]"
LOSS_ROLE = "assistant"

CONTROL_STRINGS = (
    *(delimiter.strip() for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    ROLE_MARK,
    TEXT_MARK,
    END_MARK,
)

_NEEDS_ESCAPE = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPE.sub(r"\1", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, text) turns and return the text with its loss spans as code point offsets."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            ROLE_MARK + escape(role) + TEXT_MARK,
            END_MARK,
        )
        parts.append(opening + escape(text) + closing)
        if role == LOSS_ROLE:
            spans.append(
                (offset + len(opening), offset + len(parts[-1]) - len(closing))
            )
        offset += len(parts[-1])
    return "".join(parts), spans


def parse(rendered: str) -> Iterator[tuple[str, str]]:
    """Parse rendered text into (role, text) turns, raising ``ValueError`` if it is malformed."""
    offset = 0

    def read_until(delimiter: str) -> str:
        nonlocal offset
        start, end = offset, rendered.index(delimiter, offset)
        offset = end + len(delimiter)
        return unescape(rendered[start:end])

    while offset < len(rendered):
        for role, (opening, closing) in [
            *ROLE_DELIMITERS.items(),
            (None, (ROLE_MARK, END_MARK)),
        ]:
            if rendered.startswith(opening, offset):
                offset += len(opening)
                yield role or read_until(TEXT_MARK), read_until(closing)
                break
        else:
            raise ValueError(f"no turn begins at character {offset}")
