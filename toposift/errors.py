"""User-facing exceptions for problems with a job's inputs or configuration."""


class ToposiftError(Exception):
    """Base class for toposift errors."""


class MissingInputError(ToposiftError, FileNotFoundError):
    """An input file or a stored table does not exist."""


class MissingColumnsError(ToposiftError, ValueError):
    """An input is missing required columns."""


class MalformedDumpError(ToposiftError, ValueError):
    """A dump cannot be parsed into records unambiguously."""


class InvalidPatternError(ToposiftError, ValueError):
    """A search pattern is no valid regular expression."""


class UndecidedPatternError(ToposiftError, ValueError):
    """A valid pattern could not be evaluated against a name within the time budget."""


class UnwritableNameError(ToposiftError, ValueError):
    """The file system cannot create a directory with the exact name required."""


class AlreadyPublishedError(ToposiftError, FileExistsError):
    """A write-once path already exists with different content."""


class NoSharedDirectoryError(ToposiftError):
    """No directory accessible to all executors is configured for the cluster."""


class ConcurrentReleaseError(ToposiftError):
    """Another job published to the same output directory while this one was writing."""
