"""meterline: monthly usage billing as Spark jobs.

Price books, metered usage, rosters and the billing platform's listings go in;
billing terms, billable usage, keyed outbox requests, ledger versions and audit
tables come out. See ``meterline.plans.queries`` for every job by name.
"""

from meterline.config import RunConfig

__all__ = ["RunConfig"]
