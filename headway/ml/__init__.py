"""Training sets, fare and run-duration models, and error analysis."""
