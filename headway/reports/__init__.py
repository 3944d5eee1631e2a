"""Standard reports on demand, service and data quality. Each takes a SparkSession and an input directory."""
