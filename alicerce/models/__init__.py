"""Models trained on historical proposals, and scorecard validation statistics."""
