"""Preparing large text corpora for language-model training on Spark.

Every module holds one operator over DataFrames of documents, web pages or
vectors; `jobs` applies them to a folder of tables.  Nothing outside this
subpackage imports it.
"""
