"""SQL LIKE matching of names held on the driver (schema metadata, never row data)."""

from __future__ import annotations

import re


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern (``%`` any run, ``_`` one character) to an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def like(name: str, pattern: str) -> bool:
    """Case-sensitive LIKE test of one name."""
    return re.match(like_to_regex(pattern), name, flags=re.DOTALL) is not None
