"""Custom exceptions raised by ordermill jobs."""


class OrdermillError(Exception):
    """Base class for errors that stop a job from running or publishing its result."""


class InvalidInputError(OrdermillError, ValueError):
    """Raised when a parameter or an input table is invalid."""


class EmptyInputError(InvalidInputError):
    """Raised when there is no data to import or report on."""


class ConcurrentUpdateError(OrdermillError):
    """Raised when another run publishes a new version while this run is still writing."""
