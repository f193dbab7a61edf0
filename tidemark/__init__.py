"""tidemark: data-quality and layered analytics for customer change feeds on Spark.

Change feeds of a customer register (``clientes``) and their addresses
(``enderecos``) arrive as daily workbook deliveries. tidemark validates and
normalises every row with declarative rules, records each rejection with its
reason, keeps a date-partitioned raw history, reduces that history to the
latest row per key (type 1 and type 2 slowly changing dimensions) and builds a
mart of active customers with their addresses. Every job is a Spark DataFrame
plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
