"""Write modes for loading into an existing table."""

from enum import StrEnum


class Mode(StrEnum):
    """``replace`` overwrites the table; ``append`` adds rows without checking for duplicate keys."""

    REPLACE = "replace"
    APPEND = "append"
