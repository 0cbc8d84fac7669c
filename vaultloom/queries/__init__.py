"""End-to-end jobs for the shop model. Each job is a function that takes a SparkSession and an input folder.

A job that persists tables writes them to its own temporary warehouse and reads its result from those
tables. The `sql` folder defines each job's expected result in plain SQL.
"""
