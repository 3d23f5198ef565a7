"""carestar: dimensional modelling and encounter analytics for hospital data on Spark.

The library turns normalized hospital source tables (patients, providers, encounters,
diagnosis and procedure links, claims) into a star schema with dense, repeatable
surrogate keys, an encounter-level fact table and two many-to-many bridges. It checks
key integrity, reconciles revenue between the two models, and answers the same four
business questions on either model: monthly visit volumes, diagnosis/procedure code
pairs, 30-day readmission rates and paid revenue.

Every operator is a plain function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans it and nothing passes through the driver.
"""

__all__ = ["schemas", "session"]
