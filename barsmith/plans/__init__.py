"""Jobs over landed tables: each takes a SparkSession and the folder of the tables.

These are the entry points a scheduler runs; each returns a DataFrame (read
back from what it wrote, where the job writes).
"""
