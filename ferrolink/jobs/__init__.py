"""Job entry points: each takes a Spark session and the folder of input tables.

A folder holds one Parquet dataset per table (``gtfs_routes.parquet``,
``flight_list.parquet``, ...). Every job reads whole tables and returns a
DataFrame; nothing is collected to the driver.
"""
