"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that run a job
use a scratch store in the shared checkpoint directory, so the input tables are never modified. Each
module's `_sql` counterpart holds the equivalent DuckDB SQL, which the tests use as a reference.
"""

# Default run dates, chosen for a session log covering 2024-01-01 to 2024-05-19.
TRAINING_DATE = "2024-05-01"
LAST_SCORED_WEEK = "2024-04-29"
RUN_DATE = "2024-05-06"
NEXT_RUN_DATE = "2024-05-13"
FINAL_RUN_DATE = "2024-05-20"
