"""Analytics on stored trades, implemented as DataFrame transformations."""
