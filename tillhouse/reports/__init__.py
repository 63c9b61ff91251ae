"""Business reports. Each takes a SparkSession and a location, and returns an unsorted DataFrame.

The location is a loaded warehouse or the order system's tables; both give the same rows. Strings
are compared exactly, so 'West' and 'WEST' are two regions. Rows with an unmatched foreign key are
grouped under null.
"""
