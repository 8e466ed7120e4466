"""Exceptions for invalid input. Each error message identifies the offending file or column."""


class InputError(Exception):
    """Base class for errors caused by invalid input."""


class MissingInputError(InputError, FileNotFoundError):
    """A file or directory does not exist."""


class EmptyInputError(InputError, ValueError):
    """A file is empty, with no header or records."""


class MissingColumnError(InputError, ValueError):
    """A table is missing a required column."""


class IncompleteOutputError(InputError):
    """An output contains partial data from an unfinished write."""


class OutputConflictError(InputError, FileExistsError):
    """The output path contains data that was not written by this library."""
