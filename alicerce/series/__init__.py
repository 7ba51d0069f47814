"""Interest and inflation series: from raw snapshots to monthly indicators, audits and trends."""
