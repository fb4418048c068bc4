"""Exceptions for expected job failures, reported to the operator as a plain message."""


class OrderloomError(Exception):
    """Base class for all expected failures."""


class MissingInputError(OrderloomError):
    """A required file or table does not exist."""


class MissingColumnError(OrderloomError):
    """An input is missing a required column."""


class MalformedInputError(OrderloomError):
    """A file cannot be parsed without data loss."""


class KeyViolationError(OrderloomError):
    """A table violates a primary or foreign key constraint."""


class ConfigurationError(OrderloomError):
    """A setting or argument is missing or invalid."""
