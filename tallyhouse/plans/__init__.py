"""Batch jobs and reports.

There are three kinds of public function, all taking the SparkSession as their first argument:

* a *job* (``run_...``) takes directories, writes tables and returns a summary;
* a *report* takes an input directory and returns a DataFrame;
* a *preview* (``preview_...``) is a dry run: it runs a job against a scratch output directory,
  leaves its input unchanged, and returns the job's result as a DataFrame.
"""
