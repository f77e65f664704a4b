"""ledgerlake: a Spark-native medallion pipeline for accounting journal entries.

Raw ledger extracts (a posting-type lookup, a cost-centre dimension and journal
facts) are landed as Bronze tables under declared schemas, cleaned into Silver,
enriched with their labels and summarised into Gold.  Every step is a plain
DataFrame transformation, so Catalyst plans the whole chain and Spark runs it
across a cluster.

Packages:

* ``ledgerlake.functions`` - column expressions (money, dates, statuses).
* ``ledgerlake.operators`` - schema-independent transforms (conform, filter,
  lookup joins, summaries, latest-version rule, preview).
* ``ledgerlake.sources``   - raw extracts, the table catalog and file stores.
* ``ledgerlake.plans``     - the ledger datasets built from those operators, the
  journal store bucketed by entry id for merges, and the medallion catalog jobs.
* ``ledgerlake.streaming`` - Structured Streaming versions of the loads.
* ``ledgerlake.jobs``      - one runnable job per dataset, taking a raw folder.
"""

__version__ = "0.1.0"
