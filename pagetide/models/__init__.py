"""Models trained on page creations: bot detection, forecasting, segmentation and outlier scoring."""
