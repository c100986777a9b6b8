"""Models trained on admissions data for prediction, segmentation, matching and anomaly detection."""
