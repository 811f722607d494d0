"""Curation, quality measurement and release gating of temperature telemetry on Spark."""

from thermogate.contract import DEFAULT_CONTRACT, Contract, Thresholds
from thermogate.session import get_session

__all__ = ["DEFAULT_CONTRACT", "Contract", "Thresholds", "get_session"]
__version__ = "0.1.0"
