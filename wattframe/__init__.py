"""Spark jobs that load, clean and query open energy data.

``functions`` holds Column expressions, ``operators`` DataFrame operators,
``sources`` readers of landed bytes and files, ``sinks`` the table store and
exports, ``streaming`` the continuous loaders and ``plans`` the dataset jobs and
dashboard queries built from them.
"""
