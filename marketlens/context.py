"""Run context: the lineage stamps one job run puts on everything it writes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one job run.

    Operators never call ``current_date`` or ``current_timestamp`` themselves:
    ``run_date`` is the business date the run stands for and ``now`` the single
    job time stamped as ``processed_at`` / ``captured_at``, so a rerun is
    reproducible and every row of one run carries the same time.
    """

    run_date: dt.date
    now: dt.datetime = field(default_factory=_now)
    batch_id: str | None = None

    def with_batch(self, batch_id: str, run_date: dt.date) -> "RunContext":
        return RunContext(run_date=run_date, now=self.now, batch_id=batch_id)
