"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from sensorflow.functions.parsing import parsed_columns, strip_control

__all__ = ["parsed_columns", "strip_control"]
