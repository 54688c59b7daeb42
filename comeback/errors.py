"""Custom exceptions raised by the library."""


class ComebackError(Exception):
    """Base class for the library's exceptions."""


class StorageError(ComebackError):
    """A file or table is missing, or cannot be read or written."""


class SettingsError(ComebackError, ValueError):
    """The run settings are invalid."""


class NoTrainingRowsError(ComebackError):
    """No orders are available to train the model."""


class ConvergenceError(ComebackError):
    """An iterative fit reached its iteration limit without converging."""
