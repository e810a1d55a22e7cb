"""Decoding of HTML character references such as `&amp;`, `&#233;` and `&#x4E66;`."""

import re
from html import unescape
from html.entities import html5

# Python rejects very long integer strings, so truncate them: eight significant digits already exceed the Unicode range.
_LONG_NUMBER = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_REFERENCE = re.compile(
    "&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*+(?:;|(?!=))))"
)


def decode_text(text: str) -> str:
    """Decode character references in a single pass, leaving unknown entities unchanged."""
    return unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def decode_attribute(value: str) -> str:
    """Like `decode_text`, but skip entity names followed by '=' instead of ';', so '?a=1&copy=2' is unchanged."""
    return _REFERENCE.sub(
        lambda match: (
            html5.get(match[1], match[0]) if match[1] else decode_text(match[0])
        ),
        value,
    )
