"""Jobs of ``(spark, tables_dir)``: read a folder of tables, run the operators, return a DataFrame.

``load`` cleans and loads raw exports, ``reports`` answers the reports,
``series`` builds dense series and features, ``evaluation`` scores stored
predictions, ``models`` runs the per-entity fits and back-tests, ``io``
ingests workbooks, round-trips a database and serves the dashboard tables.
"""
