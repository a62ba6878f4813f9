"""Alert policies that map metric values to severity levels."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from deskpulse.functions.lookups import case_when, lookup
from deskpulse.functions.numbers import is_finite

OK = "ok"
NOTICE = "notice"
WARNING = "warning"
HIGH = "high"
CRITICAL = "critical"

FROM = operator.ge
ABOVE = operator.gt
BELOW = operator.lt

Bound = float | Column


@dataclass(frozen=True)
class Policy:
    """Alert thresholds for one metric.

    ``breaches`` is the comparison: ``FROM``, ``ABOVE`` or ``BELOW``. ``bounds`` maps severities to
    thresholds, most severe first. A value that breaches ``urgent_at`` should interrupt the user. If
    ``only_in_state`` is set, values in any other state never breach a threshold.
    """

    breaches: Callable[[Column, Bound], Column]
    bounds: Mapping[str, Bound]
    urgent_at: Bound | None = None
    only_in_state: str | None = None

    def severity(self, value: Column, state: Column | None = None) -> Column:
        """Return the highest severity whose threshold is breached, otherwise ``ok``; null for a null value."""
        cases = (
            (self.is_breached(value, state, threshold), level)
            for level, threshold in self.bounds.items()
        )
        return case_when(cases, when(value.isNotNull(), OK))

    def urgent(self, value: Column, state: Column | None = None) -> Column:
        """Return whether the value is urgent, or null for a null value."""
        is_urgent = (
            False
            if self.urgent_at is None
            else self.is_breached(value, state, self.urgent_at)
        )
        return when(value.isNotNull(), is_urgent)

    def is_breached(
        self, value: Column, state: Column | None, threshold: Bound
    ) -> Column:
        """Return whether the value breaches the threshold and the state matches ``only_in_state``, if set."""
        breached = self.breaches(value, threshold)
        return (
            breached & lit(state).eqNullSafe(self.only_in_state)
            if self.only_in_state
            else breached
        )


def rising_policy(warning: Bound, critical: Bound) -> Policy:
    """Build a policy that alerts at or above the given thresholds. Critical values are urgent."""
    return Policy(FROM, {CRITICAL: critical, WARNING: warning}, urgent_at=critical)


def low_space_policy(threshold: float) -> Policy:
    """Build a policy where values below the threshold are critical but never urgent."""
    return Policy(BELOW, {CRITICAL: threshold})


# Default fleet thresholds: degrees Celsius for temperature, percent for all other metrics.
CPU_WARNING, CPU_CRITICAL = 50.0, 80.0
TEMPERATURE_WARNING = 70.0
TEMPERATURE_CRITICAL = 90.0
DISK_LOW = 10.0
POLICIES = {
    "cpu": rising_policy(CPU_WARNING, CPU_CRITICAL),
    "temperature": rising_policy(TEMPERATURE_WARNING, TEMPERATURE_CRITICAL),
    "memory": Policy(ABOVE, {CRITICAL: 90, HIGH: 80, WARNING: 70}),
    "disk_free": low_space_policy(DISK_LOW),
    "battery": Policy(
        BELOW,
        {CRITICAL: 20, HIGH: 40, WARNING: 60, NOTICE: 85},
        urgent_at=5,
        only_in_state="discharging",
    ),
    "battery_pack": Policy(BELOW, {CRITICAL: 10}, urgent_at=10),
}


def reading_severity(policies: Mapping[str, Policy] = POLICIES) -> Column:
    """Return a reading's severity: ``ok`` if its metric has no policy, null if its value isn't finite."""
    return _evaluate_policies(policies, Policy.severity, OK)


def reading_urgency(policies: Mapping[str, Policy] = POLICIES) -> Column:
    """Return whether a reading is urgent under its metric's policy, or null if its value isn't finite."""
    return _evaluate_policies(policies, Policy.urgent, False)


def is_critical(policies: Mapping[str, Policy] = POLICIES) -> Column:
    """Return whether a reading is critical under its metric's policy. Supports predicate pushdown."""
    value, state = col("value"), col("state")
    conditions = (
        (col("metric") == metric)
        & policy.is_breached(value, state, policy.bounds[CRITICAL])
        for metric, policy in policies.items()
        if CRITICAL in policy.bounds
    )
    return is_finite(value) & reduce(operator.or_, conditions, lit(False))


def _evaluate_policies(
    policies: Mapping[str, Policy], evaluate: Callable[..., Column], otherwise: object
) -> Column:
    value, state = col("value"), col("state")
    results_by_metric = {
        metric: evaluate(policy, value, state) for metric, policy in policies.items()
    }
    return when(is_finite(value), lookup(col("metric"), results_by_metric, otherwise))
