"""Operators for preparing language-model training text on Spark.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder. Nothing else in the package imports this
subpackage.
"""
