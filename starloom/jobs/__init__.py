"""Ready-made jobs: each takes a Spark session and the folder of extracts and returns a DataFrame."""
