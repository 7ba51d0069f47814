"""Time-based split: train on proposals dated before a cutoff and hold out the rest."""

from datetime import date

DEFAULT_CUTOFF = date(2024, 1, 1)


def proposed_before(cutoff: date) -> str:
    """Return a SQL predicate for proposals dated before ``cutoff``; false for null dates."""
    return f"coalesce(data_proposta < DATE'{cutoff}', false)"
