"""Column functions for message bodies, event times, money and channels."""
