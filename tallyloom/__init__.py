"""PySpark jobs that clean raw business tables and build reports from them.

``functions`` contains column expressions, ``operators`` schema-agnostic DataFrame transformations and
``sources`` readers and writers. ``plans`` and ``streaming`` combine them into jobs for each business domain.
"""

__version__ = "0.1.0"
