"""terrasol: Spark jobs for solar, weather, sensor, glucose, agronomy and vision data.

Every operator takes DataFrames (plus key columns and parameters) and returns a
DataFrame; nothing collects fact rows to the driver.  The ``plans`` package wires
the operators into named jobs that read a folder of Parquet tables.
"""

__all__ = ["session", "tables"]
