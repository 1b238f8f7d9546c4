"""Training, evaluating and explaining fraud classifiers."""
