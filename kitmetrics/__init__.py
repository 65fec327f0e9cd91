"""kitmetrics: finance and operations reports of a meal-kit business on Spark.

Reports are lazy functions from DataFrames to a DataFrame (``kitmetrics.plans``);
``kitmetrics.reports`` runs each of them over a folder of input tables, and
``kitmetrics.jobs`` and ``kitmetrics.streaming`` write them as tables.
"""

__version__ = "0.1.0"
