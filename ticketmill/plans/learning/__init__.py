"""Machine learning models trained on historical tickets."""
