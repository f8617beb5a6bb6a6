"""Models trained on batch logs, used to choose a batch size and decide when to pause a run."""
