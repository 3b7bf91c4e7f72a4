"""quotelake: a Spark lake of periodic crypto-market snapshots.

Landed API pages are normalised into a date-partitioned Bronze layer,
validated and deduplicated into an insert-only Silver table, reported on
daily, and summarised into Gold tables (market overview, coin performance).
"""

__version__ = "0.1.0"
