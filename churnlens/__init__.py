"""churnlens: subscriber-attrition analytics as composable Spark DataFrame operators.

The package cleans a raw customer extract, measures churn and lost revenue by
segment, ranks churn drivers, estimates survival curves, trains and checks
risk models with MLlib, and evaluates retention campaigns. Every operator
takes and returns DataFrames; column names and constants are parameters
whose defaults live in :mod:`churnlens.config`.
"""

__version__ = "0.1.0"
