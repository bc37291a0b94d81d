"""Customer value analytics on Apache Spark: builds a customer log and downstream datasets from sales lines."""
