"""Search-interest analytics on Spark.

Combines a sheet of keywords by category with responses from a trend service into a single fact table of
``(id, keyword, date, value, trend_type)``, which feeds leaderboards, month matrices,
chart data, audits and models.

``functions``  column expressions
``operators``  DataFrame transformations
``models``     fitted models: shapes, categories, forecasts, level shifts
``sources``    readers, stored tables, saved reports, databases and the service client
``jobs``       batch jobs that update a stored table or save reports
``streaming``  jobs that incrementally update stored tables from incoming files
``plans``      predefined queries over a directory of input tables
``llm``        text corpus preparation for language models; optional, and no other subpackage depends on it
"""

__version__ = "0.1.0"
