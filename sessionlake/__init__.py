"""Spark jobs for website session data of an insurance shop.

The change log of the source session table is decoded into a day-partitioned
Parquet lake, checked against the table's schema and key, and summarised into
daily marts (sessions by device, action and traffic source; priced sessions and
totals by product).  Every job is a DataFrame plan: Catalyst and the Parquet
reader do projection and filter pushdown, and no row passes through Python
unless a job says so.
"""

from sessionlake.session import build_session, work_dir

__version__ = "0.1.0"

__all__ = ["__version__", "build_session", "work_dir"]
