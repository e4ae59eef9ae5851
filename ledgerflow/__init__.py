"""ledgerflow: income and expense ledger analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that answers for
all users at once, with ``user_id`` as the leading grouping key and an explicit
``as_of`` date wherever a report is relative to "now".
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
