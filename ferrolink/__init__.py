"""Rail and air transport analytics on Spark.

GTFS timetables and flight lists become origin-destination trips, cleaned
stations and routes, distance and CO2 measures, a transport mart and a rail
star schema, with search, coverage and data-quality queries over them.
"""
