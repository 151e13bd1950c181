"""Complete jobs: each takes a Spark session and a folder of flow tables and returns a DataFrame."""
