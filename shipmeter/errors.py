"""Exceptions that abort a load. Jobs raise them before modifying a table."""


class LoadError(Exception):
    """The input failed validation, so nothing was loaded."""


class SchemaError(LoadError):
    """The input schema is incompatible with the table schema."""


class ConflictError(LoadError):
    """The write would have overwritten another job's concurrent changes to the table."""
