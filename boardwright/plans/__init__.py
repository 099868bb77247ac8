"""Batch jobs. Each takes a session and a source of tables, and returns its result.

Jobs that write take an ``output`` folder, which defaults to a fresh one in the shared folder.
"""

from datetime import date, datetime

# The moments that jobs report on unless told otherwise, so that a bare call is reproducible.
# Pass ``None`` for the present; the command line does so by default.
REPORTING_DATE = date(2024, 3, 15)
CLEANUP_TIME = datetime(2024, 4, 12)
