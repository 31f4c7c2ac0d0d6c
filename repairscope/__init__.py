"""repairscope: a Spark-native engine for consolidating and searching a national
directory of car-repair shops.

The package turns landed municipal CSV files into a cleaned relational model
(regions, shops, brands, brand keywords, shop-brand links) and answers searches
over it by region, repair grade, brand, opening time and distance, for one origin
or a whole table of them.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, joins, aggregates and windows, so
Catalyst and AQE plan the physical work.

Layout:

- ``functions``: column expressions (whitespace, hours, coordinates, regions, codes).
- ``sources``: readers and writers (landed files, CSV, JSON, HTML pages, stored tables).
- ``operators``: table-level operators (cleaning, model loading, brands, search,
  spatial joins, payload parsing, data quality).
- ``plans``: named jobs over a folder of tables, one per query.
- ``streaming``: Structured Streaming versions of the ingest and search jobs.
"""

__version__ = "0.1.0"
