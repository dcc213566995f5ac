"""Operators for preparing language-model training data.

Each module holds one operator: a general DataFrame interface and a thin
``*_job(spark, source_dir)`` entry point that applies it to a folder of tables.
"""
