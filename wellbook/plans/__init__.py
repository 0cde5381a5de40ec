"""Predefined jobs that run on a directory of registry tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. All accept ``settings``. Jobs that
write output also accept ``output_dir``, which defaults to a new directory in the shared workspace.
"""
