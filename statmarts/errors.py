"""Exceptions raised for invalid job input."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a job's input is invalid. Retrying with the same input will not help."""


class MissingTableError(InputError):
    """Raised when required tables are missing from a source or warehouse."""

    def __init__(self, names: Iterable[str], location: str):
        super().__init__(f"{location} has no table {', '.join(names)}")


class InvalidSourceError(InputError):
    """Raised when a source violates a constraint that the marts depend on."""


class InvalidMartError(InputError):
    """Raised when a custom mart cannot be built from its definition."""
