"""Predictive models. Predictions are returned with their held-out ground truth for evaluation."""
