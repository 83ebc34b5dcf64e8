"""gatewise: distributed profiling, preparation, scoring and evaluation of
card-transaction fraud classifiers on Spark.

Every operator is a function from DataFrames to a DataFrame; the jobs in
:mod:`gatewise.plans` wire them to the stored tables.
"""

__all__ = ["MODEL_FEATURES", "LABEL"]

# The twelve anonymised components the fraud network is trained on, in
# training order, and the label column name.
MODEL_FEATURES = ["V3", "V4", "V9", "V10", "V11", "V12", "V14", "V16", "V17", "V18", "V21", "V22"]
LABEL = "Class"
