"""strata: a layered sales warehouse on Spark.

Loads CRM and ERP extracts into bronze tables, cleanses them into silver, integrates them into
a gold star schema (customer and product dimensions, sales fact) and checks data quality at
every layer. Every step is a DataFrame transformation that Spark plans and distributes.
"""
