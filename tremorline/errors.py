"""Exceptions raised to abort a job."""


class EmptyInputError(RuntimeError):
    """Raised when a required input, such as the boundaries or the feed manifest, is empty."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to a table first. Nothing was changed, so the job is safe to retry."""


class NotConvergedError(RuntimeError):
    """Raised instead of returning an incorrect result when a fit does not converge within its iteration limit."""
