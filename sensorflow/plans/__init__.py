"""Named end-to-end jobs over a folder of input tables.

Every job takes ``(spark, folder)``, reads the tables it needs from that
folder and returns a DataFrame; jobs with external side effects also have a
writer in ``sensorflow.sinks``.  ``reference_sql(name)`` returns an
independent DuckDB formulation of a job where one exists, used by the tests.
"""

from sensorflow.plans.sql import expand_shared, reference_sql, reference_sql_names

__all__ = ["expand_shared", "reference_sql", "reference_sql_names"]
