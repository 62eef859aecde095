"""Jobs: each takes a SparkSession and a folder of tables and returns one report DataFrame."""
