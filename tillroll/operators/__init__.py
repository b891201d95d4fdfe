"""DataFrame-to-DataFrame transformations, independent of table storage.

Most are lazy and only build a query plan. A few trigger Spark jobs when called: to sample a large table for
hot keys, to compute a date or quantile that later steps need, or to checkpoint a result that is reused.
"""
