"""Operators that prepare text corpora and chat logs for language-model training.

Each operator takes and returns DataFrames and keeps its work in Spark jobs:
nothing that grows with the corpus passes through one task or the driver.
Steps that several later jobs read are written below ``spark.checkpoint.dir``
(see :mod:`cinelake.llm.staging`), so a lost executor costs a task, not a job.
"""
