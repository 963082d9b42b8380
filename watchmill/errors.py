"""Exceptions for job failures that an operator can act on."""


class WatchmillError(Exception):
    """Base class for watchmill exceptions."""


class ConfigurationError(WatchmillError, ValueError):
    """A required setting or argument is missing or invalid."""


class MissingInputError(WatchmillError):
    """Required input files or folders do not exist."""


class CorruptInputError(WatchmillError):
    """The input is corrupt and no quarantine location is configured."""


class DatabaseError(WatchmillError):
    """The dashboard database is unreachable or rejected a load."""


class IncompleteRunError(WatchmillError):
    """A stage did not complete; rerun the job to resume it."""
