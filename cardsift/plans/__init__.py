"""Named end-to-end jobs.

Each job takes a SparkSession and the folder holding the Parquet tables
(``messages``, ``rule_replies``, ``model_replies``, ``status_history``,
``labeled_transactions``) and returns a DataFrame.
"""
