"""tunefold: a PySpark engine for music-catalog collection data.

It turns landed API documents (albums, audio features, artists and browse pages) into
deduplicated catalog tables, reports on them, follows discovery keys hop by hop,
trains a duration regressor and classifies genres by nearest neighbours, all as
Spark DataFrame jobs.
"""

__version__ = "0.1.0"
