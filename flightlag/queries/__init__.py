"""Every job and report as a function that takes a SparkSession and a folder of Parquet tables.

Queries that write output use a new folder under ``spark.checkpoint.dir``.

Each module has a ``_sql`` counterpart with reference implementations in DuckDB SQL.
The tests compare the results of the two.
"""

# The input tables, each stored in the folder as <name>.parquet.
TABLES = {
    "flight_reports": "raw reports as filed, with copies, corrections and errors",
    "flight_csv_lines": "delivered CSV files, a row per line with its file_name and line_no",
    "flight_history": "clean flights of earlier years",
    "flight_messages": "the topic that the scoring jobs read",
    "score_log": "the probability that a model_version gave a flight, and any known ArrDelay",
    "saved_features": "the feature transform of the model in service",
    "saved_trees": "the trees of the model in service",
}
