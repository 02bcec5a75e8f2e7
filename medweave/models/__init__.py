"""Models trained on the transfer log, summary texts and historical citations."""
