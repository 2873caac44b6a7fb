"""Models trained on discharges: cost and stay prediction, label imputation, clustering and anomaly detection."""
