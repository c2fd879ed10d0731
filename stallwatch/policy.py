"""Business configuration: health score weights, thresholds and intervention rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Order matters: ties between components resolve to the one listed first.
COMPONENTS = ("fulfillment", "satisfaction", "retention", "growth")
COMPOSITES = (*COMPONENTS, "health")

# Most urgent first.
PRIORITIES = HIGH, MEDIUM, LOW = ("High", "Medium", "Low")

AT_RISK = "At-Risk"
NO_DECLINE = "no_decline"
UNKNOWN = "Unknown"
ALL = "All"

# Delays outside this range, in days, are treated as outliers and clipped.
DELAY_LIMITS = (-30, 60)
REVIEW_SCALE = (1, 5)
MIN_GOOD_REVIEW_SCORE = 4
MAX_BAD_REVIEW_SCORE = 2
# Month-over-month change in log sales is clipped to plus or minus this value.
MOMENTUM_LIMIT = 2


@dataclass(frozen=True)
class Scorecard:
    """Weights and thresholds that map monthly metrics to components, health and a band.

    Attributes:
        metric_weights: For each component, the weight of each standardised metric.
        component_weights: The weight of each component in overall health.
        lower_is_better: Metrics whose sign is flipped, so that higher always means healthier.
        band_ceilings: The inclusive upper bound of each band, in ascending order.
        top_band: The band for scores above the last ceiling.
    """

    metric_weights: Mapping[str, Mapping[str, float]]
    component_weights: Mapping[str, float]
    lower_is_better: frozenset[str]
    band_ceilings: Mapping[str, float]
    top_band: str

    @property
    def metrics(self) -> list[str]:
        """The distinct metrics used across all components."""
        return list(
            dict.fromkeys(
                m for weights in self.metric_weights.values() for m in weights
            )
        )


@dataclass(frozen=True)
class Playbook:
    """Rules that assign a seller's recommended action and intervention priority.

    Attributes:
        actions: The recommended action, keyed by weakest component.
        default_action: The fallback when the weakest component is not in ``actions``.
        thriving_action: The action for sellers who score ``thriving_from`` or more.
        high_below, high_drop: Priority is High below this score or after at least this drop.
        medium_below, medium_drop: The equivalent thresholds for Medium. All other sellers are Low.
    """

    actions: Mapping[str, str]
    default_action: str
    thriving_action: str
    thriving_from: float = 75
    high_below: float = 25
    high_drop: float = 20
    medium_below: float = 50
    medium_drop: float = 10


SCORECARD = Scorecard(
    metric_weights={
        "fulfillment": {
            "delivered_rate": 0.35,
            "on_time_rate": 0.35,
            "avg_late_days": 0.30,
        },
        "satisfaction": {"avg_review_score": 0.60, "good_review_rate": 0.40},
        "retention": {"repeat_order_rate": 1.00},
        "growth": {"gmv_momentum": 0.70, "order_momentum": 0.30},
    },
    component_weights={
        "fulfillment": 0.3,
        "satisfaction": 0.3,
        "retention": 0.2,
        "growth": 0.2,
    },
    lower_is_better=frozenset({"avg_late_days"}),
    band_ceilings={AT_RISK: 25, "Watch": 50, "Healthy": 75},
    top_band="Strong",
)

PLAYBOOK = Playbook(
    actions={
        "fulfillment": "shipping help",
        "satisfaction": "quality audit",
        "retention": "win-back tools",
        "growth": "demand support",
    },
    default_action="demand support",
    thriving_action="nurture",
)
