"""The business areas.

In each package, ``jobs`` holds the entry points, which take a session and an input folder and do all reading
and writing. The other modules are plain DataFrame transformations that can be used on any table with the same
columns. ``sql`` states in DuckDB SQL what each job must return.
"""
