"""vulnforge: vulnerability-feed analytics on Apache Spark.

The library reads CVE feed items, CPE dictionary items and feed fetch logs as
DataFrames and derives from them

* the current revision of every CVE with its affected products reduced to
  version ranges (``cves``),
* a change log of the products touched by each accepted revision,
* the reduced table of vulnerable version ranges per product
  (``vulnerable_cpes``),
* the deduplicated dictionary of application products (``cpe_dictionary``),
* the feed ledger that tells which feeds are due for a fetch,

in batch (``vulnforge.plans``) or continuously with Structured Streaming
(``vulnforge.streaming``).  Every step is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and it runs
distributed.
"""

__all__ = ["schemas"]
