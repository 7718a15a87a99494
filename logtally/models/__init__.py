"""Models trained on the request log. Spark aggregates the requests into features and fits the models on them."""
