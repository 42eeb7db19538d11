"""Finance and sales warehouse jobs for Apache Spark."""

from ledgerloom.session import build_session
from ledgerloom.settings import Settings
from ledgerloom.sources.inputs import Inputs
from ledgerloom.warehouse import Warehouse

__all__ = ["Inputs", "Settings", "Warehouse", "build_session"]
