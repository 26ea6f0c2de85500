"""ML models: user segmentation, package recommendations, churn risk and demand forecasting."""
