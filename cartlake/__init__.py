"""cartlake: a PySpark retail lakehouse.

Raw retail extracts (customers, products, orders, payments, inventory,
clickstream, shipments) are landed as text (bronze), cleaned into one current
typed row per key (silver), aggregated into revenue, lifetime-value, product,
stock and fulfillment marts (gold), turned into labelled model inputs
(features), checked by data-quality rules and summarised by reports and
dashboard analytics.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own expressions; callers pass an explicit
``as_of`` date so results never depend on the clock.
"""

__all__ = ["session"]
