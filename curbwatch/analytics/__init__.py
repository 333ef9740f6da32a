"""Reports for policy authors and enforcement teams, built on ``curbwatch.operators``."""
