"""Change data capture for proposal inserts, updates and withdrawals, including late and duplicate events."""
