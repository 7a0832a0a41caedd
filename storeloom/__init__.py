"""storeloom: loading and sales analytics for an online store, as Spark DataFrame jobs.

The package reads raw customer, product, order, order-line and payment feeds,
validates and deduplicates them, assigns store keys, keeps every rejected row
with its reason, appends the accepted rows to the store, and reports on sales.

Layout:

* ``functions``  -- Column helpers: text normalisation, feed parsing, money, calendar.
* ``operators``  -- generic DataFrame operators: ordered dedup, dense keys, rule
  chains, constraint checks, table mutations, sampling, prefix scans.
* ``sources``    -- reading feeds and store tables; CSV, sectioned-report and JDBC sinks.
* ``plans``      -- the store's jobs: feed parsing and profiling, the five loads and
  the full load run, sales reports and store maintenance.
* ``streaming``  -- Structured Streaming versions of the loads and running reports.
"""

__version__ = "0.1.0"
