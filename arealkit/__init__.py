"""Small-area estimation over versioned administrative geographies, on Spark.

Yearly jobs that (1) roll unit coverage lists over to the current geography
and (2) estimate population and housing tables for every covering unit,
calibrated to known totals by iterative proportional fitting.
"""

__version__ = "0.1.0"
