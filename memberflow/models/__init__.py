"""Machine learning jobs on event data: scoring, forecasting, segmentation and recommendations."""
