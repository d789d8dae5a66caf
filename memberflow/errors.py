"""Custom exceptions raised by jobs."""


class DataQualityError(RuntimeError):
    """The input or a newly written table failed a data quality check."""


class StateConflictError(RuntimeError):
    """Saved state does not match the output tables, so continuing would corrupt them."""


class ConvergenceError(RuntimeError):
    """An iterative computation did not converge within its iteration limit."""
