"""Query plans: one function per job, taking a SparkSession and a data folder."""
