"""Statistical and machine-learning models.

Features are built in Spark, and models with one row per customer, order or visit are fitted with MLlib. Only
systems whose size is bounded by the number of calendar periods are solved in memory.
"""
