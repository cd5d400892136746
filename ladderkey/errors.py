"""Exceptions that abort a job. Invalid rows are quarantined and never raise."""


class LadderKeyError(ValueError):
    """Base class for all errors explicitly raised by this library."""


class UnusableInput(LadderKeyError):
    """The input table, its values or the threshold are invalid for the job."""


class InvalidKeyError(LadderKeyError):
    """A key, or a stored part of one, is incomplete or has invalid bounds."""


class NoCurrentKeyError(LadderKeyError):
    """No order-preserving key has been issued."""


class NoSharedFolderError(LadderKeyError):
    """No shared folder accessible to all executors is configured for the cluster."""


class OverlappingPathsError(LadderKeyError):
    """Writing an output would overwrite an input or another output."""
