"""Models trained on stored trades, each with an evaluation on held-out data."""
