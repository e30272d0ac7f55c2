"""Whole jobs: each reads the raw tables from a data folder and runs one report or run.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; jobs that write tables put them under the session's warehouse
folder (see :mod:`ledgerlens.runtime`).
"""
