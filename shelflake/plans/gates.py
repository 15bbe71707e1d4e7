"""Quality gates for the daily run: default or user-configured checks and freshness limits."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from shelflake.entities import ENTITIES, Entity
from shelflake.operators.checks import (
    Check,
    Severity,
    accepted_range,
    accepted_values,
    holds,
    max_length,
    not_null,
    relationships,
    unbroken_periods,
    unique,
)
from shelflake.plans.catalog import MODELS
from shelflake.plans.freshness import FreshnessLimits
from shelflake.plans.quality import GOLD_CHECKS, SILVER_CHECKS, WIDE_CHECKS
from shelflake.sources.lake import BRONZE, GOLD, SILVER, WIDE

_RULES = {
    "not_null": not_null,
    "unique": unique,
    "accepted_range": accepted_range,
    "accepted_values": accepted_values,
    "max_length": max_length,
    "relationships": relationships,
    "unbroken_periods": unbroken_periods,
    "holds": lambda table, column, condition: holds(table, column, "holds", condition),
}
_LAYER_BY_TABLE = {
    **{entity.name: BRONZE for entity in ENTITIES},
    **{m.name: m.layer for m in MODELS},
}

# An example config, as loaded from JSON. Stores rarely change, so they may go a month without updates.
EXAMPLE_GATE_CONFIG = {
    "stale_after_days": {"stores": 30},
    "checks": [
        {
            "name": "price_positive",
            "on": "products_t.price",
            "rule": "holds",
            "condition": "price > 0",
            "tolerated": 0.005,
        },
        {
            "name": "status_known",
            "on": "orders_t.order_status",
            "rule": "accepted_values",
            "values": ["Pending", "Shipped", "Completed", "Cancelled", "Returned"],
            "tolerated": 0.01,
        },
        {
            "name": "customer_exists",
            "on": "orders_t.customer_id",
            "rule": "relationships",
            "to": "customers_t",
            "tolerated": 1,
        },
        {
            "name": "email_unique",
            "on": "dim_customers.email",
            "rule": "unique",
            "count_rows": True,
            "tolerated": 1,
        },
        {
            "name": "amount_matches",
            "on": "fact_order_items.line_amount",
            "rule": "holds",
            "condition": "line_amount = quantity * unit_price",
            "tolerated": 0.01,
        },
    ],
}


@dataclass(frozen=True, eq=False)
class QualityGates:
    """Checks per layer and freshness limits per source. A source without limits is never stale."""

    checks: Mapping[str, Sequence[Check]]
    freshness: Mapping[Entity, FreshnessLimits]

    @classmethod
    def declared(cls, config: Mapping[str, Any]) -> QualityGates:
        """Build gates from a config like `EXAMPLE_GATE_CONFIG`, raising on unknown keys or names.

        `stale_after_days` overrides the freshness limit per source; None disables it. `checks`, if given,
        replaces the default checks. Each entry needs `on` (table.column), a `rule` and that rule's
        arguments, and may set `name`, `severity` and `tolerated` (the allowed fraction of failing rows).
        """
        _require_known(config, ("stale_after_days", "checks"), "setting")
        days = config.get("stale_after_days", {})
        _require_known(days, [entity.name for entity in ENTITIES], "source")
        freshness = {
            entity: (
                FreshnessLimits(error_after_hours=24 * days[entity.name])
                if entity.name in days
                else default
            )
            for entity, default in DEFAULT_GATES.freshness.items()
            if days.get(entity.name, default) is not None
        }
        if "checks" not in config:
            return cls(DEFAULT_GATES.checks, freshness)
        checks = [_build_check_from_config(**entry) for entry in config["checks"]]
        if len({(check.table, check.column, check.name) for check in checks}) < len(
            checks
        ):
            raise ValueError("two checks of one column need different names")
        checks_by_layer: dict[str, list[Check]] = {}
        for check in checks:
            checks_by_layer.setdefault(_LAYER_BY_TABLE[check.table], []).append(check)
        return cls(checks_by_layer, freshness)


DEFAULT_GATES = QualityGates(
    checks={SILVER: SILVER_CHECKS, WIDE: WIDE_CHECKS, GOLD: GOLD_CHECKS},
    freshness=dict.fromkeys(ENTITIES, FreshnessLimits()),
)


def _build_check_from_config(
    on: str,
    rule: str,
    name: str = "",
    severity: str = "error",
    tolerated: float = 0,
    **rule_kwargs: Any,
) -> Check:
    table, _, column = on.partition(".")
    _require_known([table], _LAYER_BY_TABLE, "table")
    _require_known([rule], _RULES, "rule")
    if not 0 <= tolerated <= 1:
        raise ValueError(f"the share tolerated on {on} must lie between 0 and 1")
    check = _RULES[rule](table, column, **rule_kwargs)
    return dataclasses.replace(
        check, name=name or rule, severity=Severity(severity), tolerated=tolerated
    )


def _require_known(
    names: Iterable[str], valid_names: Collection[str], kind: str
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"there is no {kind} {name!r}; choose from {', '.join(valid_names)}"
            )
