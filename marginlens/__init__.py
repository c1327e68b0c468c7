"""Marketing return and budget analytics on Apache Spark."""

from marginlens.session import build_session
from marginlens.shop import Shop

__all__ = ["Shop", "build_session"]
