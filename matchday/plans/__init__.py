"""End-to-end jobs: read the stored inputs, run the operators, write results.

Every job function takes a SparkSession and the folder holding the input
tables and returns a DataFrame. Jobs that maintain tables write them to a
versioned store in the session's shared folder and return what they wrote.
"""
