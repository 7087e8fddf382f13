"""Machine learning models trained on an ensemble of runs."""
