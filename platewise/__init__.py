"""platewise: a PySpark order warehouse for a food-delivery business.

Raw order exports are checked, loaded into a star schema and reported on with Spark
DataFrame jobs; ``platewise.jobs`` lists the runnable jobs.
"""
