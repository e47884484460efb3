"""End-to-end jobs over the census tables.

Each job function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.  Jobs with parameters
take them as keyword arguments with the documented defaults.
"""
