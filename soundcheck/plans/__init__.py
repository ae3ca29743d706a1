"""Reports: pure functions from a catalog to a lazy DataFrame.

Each report can be called either with a :class:`~soundcheck.sources.Catalog` or with
``(spark, root)``, where ``root`` is the folder holding the raw tables.
"""
