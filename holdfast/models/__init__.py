"""Machine learning jobs for risk scoring, segmentation, rule mining and forecasting."""
