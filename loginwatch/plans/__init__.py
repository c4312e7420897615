"""Named jobs: each takes (spark, data_dir) plus keyword parameters and returns a DataFrame.

``data_dir`` is a folder holding the stored tables as Parquet (see
:mod:`loginwatch.sources.tables`).  Jobs only declare plans; nothing is
collected to the driver.
"""
