"""Models trained on alerts and incidents."""
