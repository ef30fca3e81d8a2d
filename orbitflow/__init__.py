"""orbitflow: a PySpark engine for loading and analysing nested launch documents.

It reads landed page envelopes, paged sources and JDBC tables; validates each
document against the launch schema with lax scalar coercion and quarantines
the bad ones; loads new launches incrementally and idempotently (batch or
Structured Streaming); keeps a one-row summary table current; and reports on
the stored launches. Everything is expressed with the DataFrame and SQL APIs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
