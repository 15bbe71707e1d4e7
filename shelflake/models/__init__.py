"""Models trained on order history: segmentation, risk scoring, recommendations and demand forecasting."""
