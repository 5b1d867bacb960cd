"""Custom exceptions."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative method reaches its iteration limit before converging to the requested tolerance."""
