"""Thresholds of the drain rule and the feature windows, as one immutable parameter set."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LabelParams:
    """Parameters of the rule-based label.

    removal_share: smallest share of the quote reserve a single removal must take.
    removal_window_days: a removal counts when it lies within this many days after launch.
    price_before_hours / price_after_hours: swap windows before and after a removal for the price estimate.
    price_drop: smallest price drop that counts as a collapse (post/pre <= 1 - price_drop).
    readd_window_days: a privileged mint within this many days after a removal undoes it.
    peak_window_days: window after launch in which the peak liquidity holder is chosen.
    """

    removal_share: float = 0.80
    removal_window_days: int = 30
    price_before_hours: int = 1
    price_after_hours: int = 24
    price_drop: float = 0.90
    readd_window_days: int = 30
    peak_window_days: int = 30


DEFAULT_PARAMS = LabelParams()

# Address of the null account on the chain: '0x' followed by 40 zeros.
ZERO_ADDRESS = "0x" + "0" * 40
