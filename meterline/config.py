"""Parameters of one monthly billing run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunConfig:
    """Everything a run depends on besides its input tables.

    ``support_event_type`` is the event type given to added Enterprise Support
    terms; when None, the catalog entry named ``Enterprise Support`` (any case,
    last usable entry) is used. ``now`` stamps ledger rows; it is a parameter so
    a rerun writes identical values.

    Options, all off by default:

    - ``surcharge_from_roster``: a customer on the support roster with no
      price-book support term is charged through its placeholder term.
    - ``once_per_customer``: only a customer's first support term and first
      prepaid term are charged, drawn down and settled, so two prepaid
      tenants of one customer do not double its drawdown.
    - ``per_contract``: rates come from the term of the row's own contract,
      and reports attribute amounts to the term they were charged on instead
      of the customer's last term.
    """

    run_date: dt.date = dt.date(2025, 2, 1)
    support_event_type: str | None = None
    now: dt.datetime = dt.datetime(2025, 2, 1, 12, 0, 0)
    period_days: int = 30
    event_time: str = "T07:00:00Z"
    surcharge_from_roster: bool = False
    once_per_customer: bool = False
    per_contract: bool = False

    @property
    def run_date_text(self) -> str:
        return self.run_date.isoformat()

    @property
    def event_datetime(self) -> str:
        """Timestamp text sent with usage and settlement events."""
        return f"{self.run_date_text}{self.event_time}"
