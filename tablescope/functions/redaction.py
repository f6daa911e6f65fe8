"""Credential redaction of log text as one column expression.

A message is replaced whole by ``[REDACTED - contains W]`` when its lower-cased text
contains a trigger word (as a substring, also inside other words) and the text has
``=`` or ``:``. W is the first trigger of the list below that occurs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trigger words, checked in this order; the first one found names the redaction.
TRIGGER_WORDS = ("password", "pwd", "secret", "token", "key", "credential")

NOTICE_PREFIX = "[REDACTED - contains "


def trigger_word(message: Column) -> Column:
    """The first trigger word of a message that must be redacted, else null."""
    lower = F.lower(message)
    has_separator = message.contains("=") | message.contains(":")
    word = None
    for w in reversed(TRIGGER_WORDS):
        word = F.when(lower.contains(w), F.lit(w)) if word is None else F.when(lower.contains(w), F.lit(w)).otherwise(word)
    return F.when(has_separator, word)


def redact(message: Column) -> tuple[Column, Column]:
    """(redacted message, trigger word or null)."""
    word = trigger_word(message)
    text = F.when(word.isNotNull(), F.concat(F.lit(NOTICE_PREFIX), word, F.lit("]"))).otherwise(message)
    return text, word
