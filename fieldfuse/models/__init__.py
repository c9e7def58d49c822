"""Disease model components, with training and inference on Spark."""
