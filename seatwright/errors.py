"""Exceptions that abort a job before it publishes any output."""


class InvalidInput(ValueError):
    """An input table violates a constraint required for planning."""


class InvalidSetting(InvalidInput):
    """A setting is missing, not an integer or out of range."""


class SchemaMismatch(InvalidInput):
    """A stored table is missing a declared column, or the column has a different type."""
