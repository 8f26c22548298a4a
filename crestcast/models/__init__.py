"""Quantile forecasters.

MLlib has no quantile loss and fits one model at a time, but a fleet needs one model per series.
Spark therefore groups the rows and stores the models as DataFrames, while NumPy does the numerical
work within each task.
"""
