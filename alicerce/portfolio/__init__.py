"""Portfolio analytics: dashboard tables, concentration, stress tests, peers and indexation."""
