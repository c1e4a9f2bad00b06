"""Population-scale wearable and self-report analytics on Spark.

Device records and self-reports are rolled up into daily metrics per subject,
joined, given rolling personal baselines and training loads, scored with
transparent overload-risk rules, profiled for data quality, and used to train
and evaluate a classifier on a chronological split.
"""
