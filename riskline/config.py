"""Rule thresholds, weights and the event contract's value lists."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed values of the transaction contract's enumerations.
CURRENCIES = ("USD", "EUR", "MXN", "GBP", "CAD")
TRANSACTION_TYPES = ("PURCHASE", "ATM_WITHDRAWAL", "TRANSFER_OUT", "ONLINE_PAYMENT")
CATEGORIES = (
    "GROCERY",
    "ELECTRONICS",
    "LUXURY_GOODS",
    "TRAVEL",
    "GAMBLING",
    "RESTAURANT",
    "CASH_ADVANCE",
)
CHANNELS = ("MOBILE_APP", "WEB_BROWSER", "POS_TERMINAL", "ATM")
ANOMALY_TYPES = ("NONE", "IMPOSSIBLE_TRAVEL", "VELOCITY_ATTACK", "HIGH_AMOUNT_BURST")

# Reason texts written by the rules, in the order they are listed on a row.
REASON_TRAVEL = "IMPOSSIBLE_TRAVEL_DETECTED"
REASON_BURST_FORMAT = "HIGH_VELOCITY_BURST(%d_tx_in_10m)"
REASON_AMOUNT = "HIGH_TRANSACTION_AMOUNT"
REASON_DEVICE = "UNKNOWN_DEVICE_ID"
REASON_OFF_HOURS = "UNUSUAL_OFF_HOURS_ACTIVITY"
REASON_ATM = "SUSPICIOUS_ATM_WITHDRAWAL"

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds and weights of the live rule scale.

    ``slice_s`` is not a rule: it is the width of the time slices that
    per-account windows are partitioned by, so that one very busy account is
    spread over many tasks.  It must be at least ``lookback_s``.
    """

    max_speed_kmh: float = 800.0
    min_distance_km: float = 150.0
    lookback_s: int = 600
    velocity_threshold: int = 3
    high_amount: float = 800.0
    travel_weight: int = 60
    velocity_weight: int = 40
    amount_weight: int = 20
    max_score: int = 100
    fraud_threshold: int = 80
    slice_s: int = 3600

    def __post_init__(self) -> None:
        if self.slice_s < self.lookback_s:
            raise ValueError("slice_s must be at least lookback_s")


@dataclass(frozen=True)
class PatternConfig:
    """Weights of the historical pattern scale."""

    travel_base: int = 70
    high_bonus: int = 20
    device_bonus: int = 10
    burst_base: int = 50
    burst_per_event: int = 7
    cashout_score: int = 90
    high_alone: int = 20
    off_hours_first: int = 1
    off_hours_last: int = 4
    cashout_category: str = "CASH_ADVANCE"


DEFAULT_RULES = RuleConfig()
DEFAULT_PATTERN = PatternConfig()
