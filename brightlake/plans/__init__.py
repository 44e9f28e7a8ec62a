"""Jobs over the raw tables: each function takes (spark, root) and returns its result DataFrame.

``root`` is the folder holding the raw tables as ``<name>.parquet``.  Jobs
that publish tables write them below the session's shared folder (see
``brightlake.session``) and return what a reader of the written table gets.
"""
