"""Jobs that score transactions and evaluate the scores."""
