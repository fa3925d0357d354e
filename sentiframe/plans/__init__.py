"""End-to-end jobs, each a function of a SparkSession and a data folder."""
