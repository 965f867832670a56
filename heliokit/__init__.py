"""heliokit: Spark DataFrame jobs for photovoltaic fleet readings.

Cleans and joins inverter and weather readings, profiles them, builds
time-series features, fits and applies a pooled linear power model, scores
its accuracy and answers what-if weather scenarios. Every job is a plain
``DataFrame -> DataFrame`` composition of built-in Spark SQL functions, so
Catalyst plans, prunes and pushes down the whole flow.
"""

__version__ = "0.1.0"
