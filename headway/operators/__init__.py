"""Generic DataFrame-to-DataFrame operators with no transit-specific logic."""
