"""Named jobs: each function takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame. Parameters have keyword defaults."""
