"""Convergence errors. Iterative fits run to a stated tolerance; iteration limits only guarantee termination."""


class NotConvergedError(ArithmeticError):
    """Raised when a fit reaches its iteration limit before meeting its tolerance."""
