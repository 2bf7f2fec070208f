"""Jobs that write and publish tables: nightly reports, incremental refreshes, quarantines and SQL."""
